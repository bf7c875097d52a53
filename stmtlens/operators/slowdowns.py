"""Since when a statement runs slower or faster than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtlens.operators.percentiles import exact_percentiles, value_range


def _standing(counts: DataFrame) -> DataFrame:
    """Per hash and duration: `above`, the hash's executions that took longer less those that took less.

    Counts are added up by ranges of durations first and then within each range, so that a hash
    with a tenth of the log is spread.
    """
    values = counts.groupBy("statement_hash", "duration").agg(F.sum("n").alias("n")).withColumn("range", value_range(F.col("duration")))
    ranges = values.groupBy("statement_hash", "range").agg(F.sum("n").alias("n"))
    lower = Window.partitionBy("statement_hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("statement_hash", "range", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("below"), F.sum("n").over(Window.partitionBy("statement_hash")).alias("all"))
    within = Window.partitionBy("statement_hash", "range").orderBy("duration").rowsBetween(Window.unboundedPreceding, -1)
    placed = values.join(ranges, ["statement_hash", "range"]).withColumn("below", F.col("below") + F.coalesce(F.sum("n").over(within), F.lit(0)))
    return placed.select("statement_hash", "duration", (F.col("all") - F.col("n") - 2 * F.col("below")).alias("above"))


def duration_changes(statements: DataFrame) -> DataFrame:
    """Per hash that ran on two days or more: the day from which its duration changed most.

    For each day, every execution before it is compared with every one from it on; ``score`` is
    how many pairs became slower less how many became faster. ``change_day`` is the day whose
    score is furthest from 0, the earliest on ties. Medians are values that occur. Executions
    without a hash, a start or a duration are left out.

    No pairs are made. Compared with all executions, pairs within the earlier days cancel out,
    so a day's score is the sum of the earlier executions' standing among all.
    """
    runs = statements.where("statement_hash is not null and start_time is not null and duration_microsec is not null")
    runs = runs.select("statement_hash", F.to_date("start_time").alias("day"), F.col("duration_microsec").alias("duration"))
    counts = runs.groupBy("statement_hash", "day", "duration").agg(F.count("*").alias("n"))
    moved = F.sum(F.col("n").cast("decimal(19,0)") * F.col("above").cast("decimal(19,0)")).alias("moved")
    days = counts.join(_standing(counts), ["statement_hash", "duration"]).groupBy("statement_hash", "day").agg(moved, F.sum("n").alias("n"))

    earlier = Window.partitionBy("statement_hash").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    scored = days.select("statement_hash", "day", F.sum("moved").over(earlier).cast("decimal(38,0)").alias("score")).where("score is not null")
    furthest = F.max_by(F.struct("day", "score"), F.struct(F.abs("score"), -F.unix_date("day"))).alias("change")
    changes = scored.groupBy("statement_hash").agg(furthest).select("statement_hash", F.col("change.day").alias("change_day"), "change.score")

    halves = runs.join(changes.select("statement_hash", "change_day"), "statement_hash")
    halves = halves.select(F.struct("statement_hash", (F.col("day") >= F.col("change_day")).alias("later")).alias("half"), "duration")
    medians = exact_percentiles(halves, "half", "duration", (50,))
    sides = medians.groupBy("half.statement_hash").agg(*[
        F.max(F.when(F.col("half.later") == later, F.col(column))).alias(f"{name}_{side}")
        for name, column in (("executions", "executions"), ("p50", "p50"))
        for side, later in (("before", False), ("after", True))
    ])
    return changes.join(sides, "statement_hash")
