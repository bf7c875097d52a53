"""A lasting history of logged statements, kept from exports that overlap."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtlens.sources.loads import with_skipping_columns
from stmtlens.sources.tables import STATEMENTS_SCHEMA, conform


def row_key(columns: list[str]) -> Column:
    """The SHA-256 of a row's values, each with its length, so that no two rows read the same."""
    values = [F.coalesce(F.concat(F.length(F.col(c).cast("string")), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*values), 256))


def create_history(spark: SparkSession, table: str) -> None:
    """Create an empty history ``table`` in a fresh folder, in place of any table of that name."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    empty = _keyed(spark.createDataFrame([], STATEMENTS_SCHEMA))
    empty.write.partitionBy("start_date").mode("overwrite").option("path", f"{root}/{table}/v-{uuid.uuid4().hex}").saveAsTable(table)


def _keyed(statements: DataFrame) -> DataFrame:
    typed = conform(statements, STATEMENTS_SCHEMA)
    return with_skipping_columns(typed.withColumn("row_key", row_key(typed.columns)))


def _days(export: DataFrame) -> DataFrame:
    """The first and last day of an export, for which repeated rows need not be found."""
    return _keyed(export).agg(F.min("start_date").alias("first"), F.max("start_date").alias("last"))


def merge_export(export: DataFrame, table: str) -> None:
    """Add the executions of an export of the log to the history ``table`` that it doesn't hold yet.

    Rows that are equal in all columns are one execution. Only new rows are written, beside
    those there are, so merging an export again adds nothing, also after a merge that failed
    half-way, and the order of exports doesn't matter. Of the history, only the keys
    of the export's days are read. One merge into a table should run at a time.
    """
    spark = export.sparkSession
    new = _keyed(export).dropDuplicates(["row_key"])
    days = _days(export).first()
    within = F.col("start_date").between(F.lit(days["first"]), F.lit(days["last"])) | F.col("start_date").isNull()
    known = spark.table(table).where(within).select("row_key")
    columns = spark.table(table).columns
    new.join(known, "row_key", "left_anti").select(*columns).sortWithinPartitions("start_date", "start_micros").write.insertInto(table)
    spark.catalog.refreshTable(table)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Every execution merged so far, once, with the log's 20 columns."""
    return spark.table(table).select(*STATEMENTS_SCHEMA.fieldNames())
