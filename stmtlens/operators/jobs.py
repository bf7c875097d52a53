"""Jobs: what a connection ran in one go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtlens.functions.decimals import cut2
from stmtlens.functions.timelabels import from_micros, micros

HOUR = 3_600_000_000


def connection_jobs(statements: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per job: statements of a connection with no pause longer than ``pause_minutes``.

    A pause is counted from the latest end so far to the next start. ``top_hash`` is the statement with
    the most total time in the job, the smallest hash among equals.

    A shared connection may run much of the log, so its statements are put in order hour by hour.
    What an hour needs of those before it is their latest end and the start of their last job;
    both come from a table with one row per connection and hour.
    """
    start = micros(F.col("start_time"))
    rows = statements.where("connection_id is not null and start_time is not null").select(
        "connection_id",
        "statement_hash",
        "duration_microsec",
        F.coalesce(F.col("error_code") != 0, F.lit(False)).cast("long").alias("failed"),
        start.alias("start"),
        (start + F.greatest(F.coalesce("duration_microsec", F.lit(0)), F.lit(0))).alias("end"),
        (start - F.pmod(start, F.lit(HOUR))).alias("hour"),
    )
    hours_before = Window.partitionBy("connection_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    in_hour = Window.partitionBy("connection_id", "hour").orderBy("start")
    keys = ["connection_id", "hour"]

    ends = rows.groupBy(*keys).agg(F.max("end").alias("end")).select(*keys, F.max("end").over(hours_before).alias("end_before"))
    latest = F.greatest("end_before", F.max("end").over(in_hour.rowsBetween(Window.unboundedPreceding, -1)))
    begins = latest.isNull() | (F.col("start") > latest + pause_minutes * 60_000_000)
    marked = rows.join(ends, keys).withColumn("begins", F.when(begins, F.col("start")))

    starts = marked.groupBy(*keys).agg(F.max("begins").alias("begins")).select(*keys, F.max("begins").over(hours_before).alias("job_before"))
    # Of statements that start together, one begins the job; the range takes in all of them.
    so_far = F.max("begins").over(in_hour.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    placed = marked.join(starts, keys).withColumn("job", F.coalesce(so_far, "job_before"))

    duration = F.sum(F.col("duration_microsec").cast("decimal(38,0)")).alias("duration")
    by_hash = placed.groupBy("connection_id", "job", "statement_hash").agg(F.max("end").alias("end"), F.count("*").alias("executions"), F.sum("failed").alias("failed"), duration)
    top = F.min(F.when(F.col("statement_hash").isNotNull(), F.struct((-F.col("duration")).alias("order"), "statement_hash"))).alias("top")
    sums = [F.sum(c).alias(c) for c in ("executions", "failed")]
    jobs = by_hash.groupBy("connection_id", "job").agg(F.max("end").alias("end"), *sums, F.sum("duration").cast("decimal(38,0)").alias("duration"), top)
    return jobs.select(
        "connection_id",
        from_micros(F.col("job")).alias("job_start"),
        from_micros(F.col("end")).alias("job_end"),
        "executions",
        "failed",
        cut2(F.col("duration"), 1000).alias("elapsed_ms"),
        F.col("top.statement_hash").alias("top_hash"),
    )
