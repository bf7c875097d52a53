"""Exact percentiles per group, without gathering a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_range(value: Column) -> Column:
    """A number that grows with the value and takes some thousand values at most.

    Each is about 1% wide.
    """
    return (F.signum(value) * F.floor(100 * F.log1p(F.abs(value).cast("double")))).cast("int")


def exact_percentiles(rows: DataFrame, key: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Per key: ``executions`` (rows with a value), ``p<n>`` for each percent and ``most``, the largest value.

    A percentile is the smallest value that occurs such that at least that share of the rows
    is at or below it. Rows are counted by key and value first, and these counts by ranges of
    values. The ranges tell in which of them each percentile lies, and only those are sorted:
    a key with a tenth of all rows is spread by its values.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("value")).agg(F.count("*").alias("n")).withColumn("bin", value_range(F.col("value")))
    ranges = counts.groupBy(key, "bin").agg(F.sum("n").alias("n"), F.max("value").alias("high"))
    in_order = Window.partitionBy(key).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(key)
    ranges = ranges.select(key, "bin", (F.sum("n").over(in_order) - F.col("n")).alias("before"), "n", F.sum("n").over(whole).alias("executions"), F.max("high").over(whole).alias("most"))
    # The rank of each percentile, for those within the range.
    ranks = F.array(*[F.struct(F.lit(p).alias("percent"), F.expr(f"(executions * {int(p)} + 99) div 100").alias("rank")) for p in percents])
    wanted = F.filter(ranks, lambda x: (x["rank"] > F.col("before")) & (x["rank"] <= F.col("before") + F.col("n")))
    ranges = ranges.select(key, "bin", "before", "executions", "most", wanted.alias("wanted")).where(F.size("wanted") > 0)

    upto = Window.partitionBy(key, "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.join(ranges, [key, "bin"]).withColumn("upto", F.col("before") + F.sum("n").over(upto))
    here = lambda p: F.exists("wanted", lambda x: (x["percent"] == p) & (x["rank"] <= F.col("upto")))
    found = [F.min(F.when(here(p), F.col("value"))).alias(f"p{p}") for p in percents]
    return placed.groupBy(key).agg(F.max("executions").alias("executions"), *found, F.max("most").alias("most"))
