"""From raw documents to packed training sequences, stage by stage.

STAGES are (name, function); each function takes (spark, docs, sf_dir), where docs is what the
stage before it kept, and returns a frame that is written before the next stage reads it. All
stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtlens.llm.components import store
from stmtlens.llm.line_dedup import without_repeated_lines
from stmtlens.llm.packing import pack
from stmtlens.llm.quality import good_documents
from stmtlens.llm.secret_scan import without_secrets
from stmtlens.llm.simhash import near_duplicates
from stmtlens.sources.shared import shared_folder


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of docs from the changed rows, with the length of the text brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the base rules and the learned cutoffs keep."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that came up before, word for word or nearly so."""
    return _like(docs, without_repeated_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Rows are told apart by a number of their own, as ids may be null or repeated.
    """
    rows = store(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    named = rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text")
    first = near_duplicates(named).where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts in which secrets are replaced by a mark."""
    return _like(docs, without_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the texts, packed into sequences of 2048."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; what each returns is written to the shared checkpoint folder."""
    out, docs = f"{shared_folder(spark)}/corpus-{uuid4()}", spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
