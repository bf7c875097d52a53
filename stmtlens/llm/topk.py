"""Exact top-k search by inner product, over any number of vectors.

Histogram selection: every query is scored against every vector, but only a histogram of each
query's scores is kept. The bin that holds the k-th highest score is split into finer bins in
the next pass, until it is a single score. A last pass returns the vectors above that score
and, of those that equal it, the smallest ids. Scores are whole numbers, so the passes agree
on them and nothing is approximate.

Queries and vectors are dealt out in blocks of a fixed size. A pass computes the scores of one
pair of blocks at a time as a matrix product, whose memory is bounded by the two sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtlens.llm.components import keep

#: Vectors and queries of a block.
BLOCK, QUERIES = 8192, 1024
#: Bins into which a pass splits a range of scores.
BINS = 256


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _blocks(vectors: DataFrame, size: int, name: str, more: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """The vectors dealt by id into blocks of about `size`, each one row of arrays."""
    count = max(1, -(-vectors.count() // size))
    block = F.pmod(F.xxhash64("id"), F.lit(count)).alias(name)
    rows = vectors.select(block, F.struct("id", *more, "v").alias("row"))
    return rows.groupBy(name).agg(F.collect_list("row").alias(f"{name}_rows")), count


def _pairs(queries: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    """Each block of queries beside each of the `count` blocks of vectors."""
    sent = queries.select("q_rows", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("v"))
    return sent.join(vectors, "v").select("q_rows", "v_rows")


def _scored(pairs: DataFrame, schema: str, pick: Callable[[dict, np.ndarray, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """What `pick` makes of the queries' columns, the vectors' ids and their scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                left, right = (batch.column(c).slice(i, 1).flatten() for c in ("q_rows", "v_rows"))
                query = {left.type.field(j).name: x for j, x in enumerate(left.flatten())}
                ids, vector = right.flatten()
                scores = (_matrix(query.pop("v")) @ _matrix(vector).T).astype(np.int64)
                own = {name: x.to_numpy(zero_copy_only=False) for name, x in query.items()}
                yield pick(own, ids.to_numpy(zero_copy_only=False), scores)

    return pairs.mapInArrow(run, schema)


def _histogram(width: int) -> Callable[[dict, np.ndarray, np.ndarray], pa.RecordBatch]:
    def pick(query: dict, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        at = (scores - query["low"][:, None]) // width
        inside = (at >= 0) & (at < BINS) & (ids != query["id"][:, None]) & (query["need"][:, None] > 0)
        at += np.arange(len(scores))[:, None] * BINS
        counts = np.bincount(at[inside], minlength=len(scores) * BINS)
        found = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(query["id"][found // BINS]), pa.array(found % BINS), pa.array(counts[found])], ["id", "bin", "n"])

    return pick


def _above(query: dict, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """Scores over the k-th, and for each query the smallest ids that equal it, as many as may be needed."""
    other = ids != query["id"][:, None]
    row, at = np.nonzero((scores > query["low"][:, None]) & other)
    tied, tie = np.nonzero((scores == query["low"][:, None]) & other)
    order = np.lexsort((ids[tie], tied))
    tied, tie = tied[order], tie[order]
    place = np.arange(len(tied)) - np.searchsorted(tied, tied)
    needed = place < query["need"][tied]
    row, at = np.concatenate([row, tied[needed]]), np.concatenate([at, tie[needed]])
    return pa.RecordBatch.from_arrays([pa.array(query["id"][row]), pa.array(ids[at]), pa.array(scores[row, at])], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of each query: query_id, rank (from 1), vec_id and score.

    Both frames have id (long, not null) and v, an array of whole numbers as double; all arrays
    have one length. Rows with the same id are one vector; if they differ, the least one counts. Products must stay under 2 ** 53. Ties go to the smaller id.
    A query is never its own answer; one with fewer than k others gets them all. Without
    queries or vectors the result is empty.
    """
    vectors, queries = (keep(rows.groupBy("id").agg(F.min("v").alias("v"))) for rows in (vectors, queries))
    size = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    longest = vectors.union(queries).agg(F.max(size)).first()[0] or 0.0
    reach = int(longest**2) + 1  # no product is larger than that of the longest vector with itself
    blocks, count = _blocks(vectors, BLOCK, "v")
    blocks = keep(blocks)
    width = 1
    while width * BINS <= 2 * reach:
        width *= BINS
    # Scores from low to low + width hold the k-th highest, as the need-th of them. A need of 0
    # means that there are fewer than k scores and all are wanted.
    state = queries.select("id", "v", F.lit(-reach).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))
    down = Window.partitionBy("id").orderBy(F.desc("bin"))
    while width:
        sent, _ = _blocks(state, QUERIES, "q", ("low", "need"))
        counts = _scored(_pairs(sent, blocks, count), "id long, bin long, n long", _histogram(width))
        running = counts.groupBy("id", "bin").agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(down))
        bins = running.groupBy("id").agg(F.collect_list(F.struct("bin", "n", "upto")).alias("bins"))
        reached = F.array_max(F.filter("bins", lambda b: b["upto"] >= F.col("need")))
        at = F.col("at")
        few = at.isNull() & (F.col("need") > 0)
        low = F.when(few, F.col("low") - 1).otherwise(F.col("low") + F.coalesce(at["bin"], F.lit(0)) * width)
        need = F.when(at.isNull(), 0).otherwise(F.col("need") - at["upto"] + at["n"]).cast("long")
        state = keep(state.join(bins, "id", "left").withColumn("at", reached).select("id", "v", low.alias("low"), need.alias("need")))
        width //= BINS
    sent, _ = _blocks(state, QUERIES, "q", ("low", "need"))
    found = _scored(_pairs(sent, blocks, count), "query_id long, vec_id long, score long", _above)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, v) with floor(scale * x) for each component; vectors with a null or non-finite one are left out."""
    vector = embeddings[vector_column].cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    return embeddings.where(usable & embeddings[id_column].isNotNull()).select(embeddings[id_column].cast("long").alias("id"), scaled.alias("v"))


def nearest_embeddings(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose vec_id is divisible by 20."""
    vectors = whole_numbers(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("id % 20 = 0"), 20)
