"""Which statements ran while others waited for locks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtlens.functions.timelabels import micros

MINUTE = 60_000_000
#: Cells of time that a run touches at most, or one more; longer runs use cells that are wider by this factor.
CELLS = 64


def _in_cells(runs: DataFrame, levels: int) -> DataFrame:
    """The runs, once for each cell of time they touch: `level`, by which cells are wide, and `cell`.

    `own` is the level at which a run touches few cells; it is also in the wider cells above.
    """

    def cells(level: int) -> Column:
        width = MINUTE * CELLS**level
        found = F.transform(F.expr(f"sequence(start div {width}, (end - 1) div {width})"), lambda cell: F.struct(F.lit(level).alias("level"), cell.alias("cell")))
        return F.when(F.col("end") - F.col("start") <= width * CELLS, found).otherwise(F.array())

    own = sum((F.when(F.col("end") - F.col("start") > MINUTE * CELLS ** (level + 1), 1).otherwise(0) for level in range(levels)), F.lit(0))
    return runs.withColumn("own", own).withColumn("at", F.explode(F.concat(*[cells(level) for level in range(levels)]))).withColumns({"level": F.col("at.level"), "cell": F.col("at.cell")}).drop("at")


def _meeting_cell(level: Column, start: Column, other_start: Column, levels: int) -> Column:
    """The cell in which two runs that overlap meet first."""
    width = F.element_at(F.array(*[F.lit(MINUTE * CELLS**k) for k in range(levels)]), level + 1)
    return F.call_function("div", F.greatest(start, other_start), width)


def lock_suspects(statements: DataFrame) -> DataFrame:
    """Per waiting and suspected statement: ``waits`` and ``lock_wait_microsec``, the time waited.

    A statement with a lock wait suspects all that ran on its host under another connection at
    any instant of its own run, the end excluded. Each suspect counts once per wait. Statements
    without a start or a positive duration never run.

    Runs meet by host and minute, so that a busy host is spread over time. Runs of over an hour
    meet others in wider cells of time, so that no run is copied more than some dozen times.
    """
    start = micros(F.col("start_time"))
    runs = statements.where("duration_microsec > 0 and start_time is not null and statement_hash is not null and connection_id is not null")
    runs = runs.select("host", "connection_id", "statement_hash", start.alias("start"), (start + F.col("duration_microsec")).alias("end"), "lock_wait_duration")
    longest = statements.agg(F.max("duration_microsec")).first()[0] or 0
    levels = 1
    while MINUTE * CELLS**levels < longest:
        levels += 1

    wait = ["host", "connection_id", "statement_hash", "start", "end"]
    waits = runs.where("lock_wait_duration > 0").groupBy(*wait).agg(F.count("*").alias("waits"), F.sum(F.col("lock_wait_duration").cast("decimal(38,0)")).alias("waited"))
    others = runs.select(F.col("host"), F.col("connection_id").alias("other_connection"), F.col("statement_hash").alias("suspect_hash"), "start", "end").distinct()
    others = _in_cells(others, levels).withColumnsRenamed({"start": "other_start", "end": "other_end", "own": "other_own"})
    met = _in_cells(waits, levels).join(others, ["host", "level", "cell"]).where(
        (F.greatest("own", "other_own") == F.col("level"))
        & (F.col("connection_id") != F.col("other_connection"))
        & (F.col("start") < F.col("other_end"))
        & (F.col("other_start") < F.col("end"))
        & (_meeting_cell(F.col("level"), F.col("start"), F.col("other_start"), levels) == F.col("cell"))
    )
    once = met.groupBy(*wait, "suspect_hash").agg(F.first("waits").alias("waits"), F.first("waited").alias("waited"))
    return once.groupBy(F.col("statement_hash").alias("waiting_hash"), "suspect_hash").agg(F.sum("waits").alias("waits"), F.sum("waited").alias("lock_wait_microsec"))
