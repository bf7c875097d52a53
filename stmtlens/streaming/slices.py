"""Streaming 15-minute slice totals per host, late rows included.

Each micro-batch reduces its own rows to partial totals per (slice, host) and
writes them under its batch id; a replayed batch overwrites its own folder,
so a restart never counts a row twice.  The totals are the sum of all
partials, so a row arriving days late still lands in its slice, and no
watermark has to decide when a slice is final.  Partials are small: at most
one row per slice and host per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stmtlens.functions.decimals import cut2
from stmtlens.functions.timelabels import slice_start
from stmtlens.sources.tables import STATEMENTS_SCHEMA

SLICE_SECONDS = 900


def slice_partials(rows: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Partial totals per (slice_start, host) of a batch of statement rows."""
    timed = rows.where(F.col("start_time").isNotNull())
    return timed.groupBy(slice_start(F.col("start_time"), slice_seconds).alias("slice_start"), "host").agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum(F.col("duration_microsec").cast("decimal(38,0)")).alias("duration_microsec"),
    )


def start_slice_totals_stream(
    spark: SparkSession,
    landing: str,
    partials: str,
    checkpoint: str,
    fmt: str = "parquet",
    slice_seconds: int = SLICE_SECONDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining slice partials for the files arriving in ``landing``."""
    rows = spark.readStream.format(fmt).schema(STATEMENTS_SCHEMA).load(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            slice_partials(batch, slice_seconds)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(partials)
        )

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_slice_totals(spark: SparkSession, partials: str) -> DataFrame:
    """Current totals per (slice_start, host): the sum over all batch partials."""
    parts = spark.read.parquet(partials)
    totals = parts.groupBy("slice_start", "host").agg(
        F.sum("executions").cast("bigint").alias("executions"),
        F.sum("duration_microsec").alias("duration_microsec"),
    )
    return totals.select("slice_start", "host", "executions", cut2(F.col("duration_microsec"), 1000).alias("elapsed_ms"))
