"""Ranking: sort keys, top N and row numbers that stay distributed.

A top-N report sorts with ``orderBy().limit()``, which Spark runs as a per-task
top-k merged on one task, so memory stays bounded by N.  Numbering *all*
groups never uses a window without a partition (that would send every group
to one task): the rows are range-partitioned and sorted across the cluster,
the sorted result is checkpointed, and each row's number is its partition's
offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stmtlens.functions.settings import SettingColumns
from stmtlens.sources.shared import shared_folder
from stmtlens.spec import DIMENSION_COLUMNS

# Sort key of each ranking setting, over the exact sums of a grouped report.
RANK_KEYS = {
    "DURATION": "sum_duration",
    "MEMORY": "sum_memory",
    "CPU": "sum_cpu",
    "EXECUTIONS": "executions",
    "LENGTH": "avg_len",
}


def report_order(s: SettingColumns, tie_columns: Sequence[str] = DIMENSION_COLUMNS) -> list[Column]:
    """Descending by the chosen key (NULL last), ties by the dimensions ascending."""
    ties = [F.col(c).asc_nulls_last() for c in tie_columns]
    if isinstance(s.order_by, str):
        key = F.col("start_time") if s.order_by == "TIME" else F.col(RANK_KEYS[s.order_by])
        return [key.desc_nulls_last(), *ties]
    by_label = F.when(s.order_by == "TIME", F.col("start_time"))
    exact, average = F.lit(None).cast("decimal(38,0)"), F.when(s.order_by == "LENGTH", F.col(RANK_KEYS["LENGTH"]))
    for name, column in RANK_KEYS.items():
        if name != "LENGTH":
            exact = F.when(s.order_by == name, F.col(column).cast("decimal(38,0)")).otherwise(exact)
    return [by_label.desc_nulls_last(), exact.desc_nulls_last(), average.desc_nulls_last(), *ties]


def top_rows(df: DataFrame, order: Sequence[Column], n: int, name: str = "row_num") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n; ties are not extended."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "row_num",
) -> DataFrame:
    """Number every row 1, 2, ... in ``order`` (restarting per ``partition_by``).

    The result keeps the sorted layout: within a partition rows follow the
    order, and every row of a partition precedes every row of the next one, so
    ``sortWithinPartitions("row_num")`` is enough to read it in order.  Only a
    table of (task, partition key) counts, at most one row per task and key
    boundary, is broadcast back to the rows.
    """
    shared_folder(df.sparkSession)
    keys = [F.col(c) for c in partition_by]
    # The range partitioning samples its input in a job of its own; keeping
    # the input lets the sample and the sort share one computation.  A frame
    # the caller already keeps is left as it is.
    keep_input = not df.is_cached
    if keep_input:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = df.orderBy(*[k.asc_nulls_last() for k in keys], *order)
    tagged = ordered.withColumn("_task", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    # Kept as well, so writing the checkpoint does not sort a second time; the
    # checkpoint then cuts the lineage and both copies are released.
    tagged.persist(StorageLevel.MEMORY_AND_DISK)
    checkpointed = tagged.checkpoint(eager=True)
    tagged.unpersist()
    if keep_input:
        df.unpersist()
    tagged = checkpointed
    counts = tagged.groupBy("_task", *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*partition_by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_task", *partition_by, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(F.broadcast(offsets), ["_task", *partition_by], "inner")
    numbered = numbered.withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
    return numbered.drop("_task", "_pos", "_first", "_before")
