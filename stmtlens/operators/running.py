"""How many statements run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtlens.functions.timelabels import from_micros, micros

MINUTE, HOUR = 60_000_000, 3_600_000_000


def peak_running(statements: DataFrame) -> DataFrame:
    """Per host and hour in which a statement starts: the most that run at once, and since when.

    A statement runs from ``start_time`` on for ``duration_microsec``, the end excluded; one
    without a start or a positive duration never runs.

    Starts and ends are swept in order of time. To spread a busy host, the sweep is cut into
    minutes: what still runs when a minute begins is the sum of all earlier minutes' starts
    less their ends, which needs one row per host and minute only. Then each minute is swept
    on its own. ``peak_at`` is the first instant of the hour with that many running, which is
    the hour's first instant if they run already.
    """
    start = micros(F.col("start_time"))
    runs = statements.where(F.col("duration_microsec") > 0).select("host", start.alias("start"), (start + F.col("duration_microsec")).alias("end"))
    # The third event changes nothing, but has the count looked at when the hour begins.
    events = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
        F.struct((F.col("start") - F.pmod("start", F.lit(HOUR))).alias("at"), F.lit(0).alias("change"), F.lit(0).alias("starts")),
    )
    event = runs.where("start is not null").select("host", F.explode(events).alias("event")).select("host", "event.*")
    instants = event.groupBy("host", "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    instants = instants.withColumn("minute", F.col("at") - F.pmod("at", F.lit(MINUTE)))

    earlier = Window.partitionBy("host").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy("host", "minute").agg(F.sum("change").alias("change"))
    carried = minutes.select("host", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))

    so_far = Window.partitionBy("host", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    swept = instants.withColumn("running", F.sum("change").over(so_far))
    highest = F.max(F.struct("running", (-F.col("at")).alias("order"))).alias("highest")
    peaks = swept.groupBy("host", "minute").agg(highest, F.sum("starts").alias("starts")).join(carried, ["host", "minute"])
    hour = F.col("minute") - F.pmod("minute", F.lit(HOUR))
    running = F.struct((F.col("carried") + F.col("highest.running")).alias("running"), F.col("highest.order").alias("order"))
    found = peaks.groupBy("host", hour.alias("hour")).agg(F.max(running).alias("peak"), F.sum("starts").alias("starts")).where("starts > 0")
    return found.select(
        "host",
        from_micros(F.col("hour")).alias("hour_start"),
        F.col("peak.running").cast("bigint").alias("peak_running"),
        from_micros(-F.col("peak.order")).alias("peak_at"),
    )
