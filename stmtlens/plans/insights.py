"""What single statements and totals don't show: overload, spread, and cost by shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtlens.functions.decimals import cut2
from stmtlens.functions.shapes import statement_shape
from stmtlens.operators.filters import operation_filter
from stmtlens.operators.jobs import connection_jobs
from stmtlens.operators.lock_waits import lock_suspects
from stmtlens.operators.percentiles import exact_percentiles
from stmtlens.operators.running import peak_running
from stmtlens.operators.slowdowns import duration_changes
from stmtlens.plans.shipped import TOTAL_OPERATIONS_SQL, cut2_sql, statements
from stmtlens.sources.tables import read_statements


def peak_running_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and hour, how many statements ran at the same time at most, and since when."""
    return peak_running(statements(spark, folder).where(operation_filter("TOTAL")))


PEAK_RUNNING_STATEMENTS_SQL = f"""
WITH runs AS (
  SELECT host, start_time, duration_microsec FROM statements WHERE {TOTAL_OPERATIONS_SQL} AND duration_microsec > 0
), hours AS (
  SELECT DISTINCT host, date_trunc('hour', start_time) AS hour_start FROM runs
), changes AS (
  SELECT host, instant, sum(change) AS change FROM (
    SELECT host, start_time AS instant, 1 AS change FROM runs
    UNION ALL SELECT host, start_time + to_microseconds(duration_microsec), -1 FROM runs
    UNION ALL SELECT host, hour_start, 0 FROM hours
  ) GROUP BY ALL
), counts AS (
  SELECT host, instant, sum(change) OVER (PARTITION BY host ORDER BY instant) AS running FROM changes
), peaks AS (
  SELECT host, date_trunc('hour', instant) AS hour_start, max(running) AS peak_running FROM counts GROUP BY ALL
)
SELECT host, hour_start, CAST(peak_running AS BIGINT) AS peak_running, min(instant) AS peak_at
FROM peaks JOIN hours USING (host, hour_start) JOIN counts USING (host)
WHERE running = peak_running AND date_trunc('hour', instant) = hour_start GROUP BY ALL
"""


def duration_percentiles_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    """How each statement's duration spreads: median, 95th and 99th percentile, maximum."""
    rows = statements(spark, folder).where(operation_filter("TOTAL") & F.col("statement_hash").isNotNull())
    found = exact_percentiles(rows, "statement_hash", "duration_microsec", (50, 95, 99))
    spread = [F.col(f"p{p}").alias(f"p{p}_microsec") for p in (50, 95, 99)]
    return found.select("statement_hash", "executions", *spread, F.col("most").alias("max_microsec"))


DURATION_PERCENTILES_BY_HASH_SQL = f"""
SELECT statement_hash, count(*) AS executions, quantile_disc(duration_microsec, 0.5) AS p50_microsec,
       quantile_disc(duration_microsec, 0.95) AS p95_microsec, quantile_disc(duration_microsec, 0.99) AS p99_microsec,
       max(duration_microsec) AS max_microsec
FROM statements WHERE {TOTAL_OPERATIONS_SQL} AND statement_hash IS NOT NULL GROUP BY statement_hash
"""


def statement_shape_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The cost of statements that differ only in literals, comments or layout, added up.

    Each distinct text is read once, however often it ran.
    """
    typed = read_statements(spark, f"{folder}/console_statements.parquet")
    logs = [log.where(operation_filter("TOTAL") & F.col("statement_string").isNotNull()).select("statement_string", "statement_hash", "duration_microsec") for log in (statements(spark, folder), typed)]
    duration = F.sum(F.col("duration_microsec").cast("decimal(38,0)"))
    texts = logs[0].unionByName(logs[1]).groupBy("statement_string", "statement_hash").agg(F.count("*").alias("executions"), duration.alias("duration"))
    shaped = texts.select(statement_shape(F.col("statement_string")).alias("shape"), "statement_hash", "executions", "duration")
    by_hash = shaped.groupBy("shape", "statement_hash").agg(F.sum("executions").alias("executions"), F.sum("duration").alias("duration"))
    found = by_hash.groupBy("shape").agg(F.count("statement_hash").alias("hashes"), F.sum("executions").alias("executions"), F.sum("duration").cast("decimal(38,0)").alias("duration"))
    return found.select("shape", "hashes", "executions", cut2(F.col("duration"), 1000).alias("elapsed_ms"))


def connection_job_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What each connection ran in one go, from when to when and at what cost."""
    return connection_jobs(statements(spark, folder).where(operation_filter("TOTAL")))


CONNECTION_JOB_RUNS_SQL = f"""
WITH runs AS (
  SELECT *, start_time + to_microseconds(greatest(duration_microsec, 0)) AS end_time
  FROM statements WHERE {TOTAL_OPERATIONS_SQL} AND connection_id IS NOT NULL
), pauses AS (
  SELECT *, max(end_time) OVER (PARTITION BY connection_id ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM runs
), jobs AS (
  SELECT *, sum(CASE WHEN latest IS NULL OR start_time > latest + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY connection_id ORDER BY start_time ROWS UNBOUNDED PRECEDING) AS job FROM pauses
), hashes AS (
  SELECT connection_id, job, statement_hash, row_number() OVER (PARTITION BY connection_id, job ORDER BY sum(duration_microsec) DESC, statement_hash) AS place
  FROM jobs WHERE statement_hash IS NOT NULL GROUP BY connection_id, job, statement_hash
)
SELECT connection_id, min(start_time) AS job_start, max(end_time) AS job_end, count(*) AS executions,
       count(*) FILTER (WHERE error_code <> 0) AS failed, {cut2_sql("sum(duration_microsec)", "1000")} AS elapsed_ms, any_value(h.statement_hash) AS top_hash
FROM jobs LEFT JOIN (SELECT * FROM hashes WHERE place = 1) h USING (connection_id, job) GROUP BY connection_id, job
"""


def lock_wait_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Which statements ran while others waited for locks, and how long those waited."""
    found = lock_suspects(statements(spark, folder).where(operation_filter("TOTAL")))
    return found.select("waiting_hash", "suspect_hash", "waits", cut2(F.col("lock_wait_microsec"), 1000).alias("lock_wait_ms"))


LOCK_WAIT_SUSPECTS_SQL = f"""
WITH runs AS (
  SELECT *, row_number() OVER () AS run, start_time + to_microseconds(duration_microsec) AS end_time FROM statements
  WHERE {TOTAL_OPERATIONS_SQL} AND duration_microsec > 0 AND statement_hash IS NOT NULL AND connection_id IS NOT NULL
), suspects AS (
  SELECT DISTINCT w.run, w.statement_hash AS waiting_hash, r.statement_hash AS suspect_hash, w.lock_wait_duration
  FROM runs w JOIN runs r ON w.host = r.host AND w.connection_id <> r.connection_id AND w.start_time < r.end_time AND r.start_time < w.end_time
  WHERE w.lock_wait_duration > 0
)
SELECT waiting_hash, suspect_hash, count(*) AS waits, {cut2_sql("sum(lock_wait_duration)", "1000")} AS lock_wait_ms FROM suspects GROUP BY ALL
"""


def statement_slowdowns(spark: SparkSession, folder: str) -> DataFrame:
    """The day from which each statement ran slower or faster than before."""
    found = duration_changes(statements(spark, folder).where(operation_filter("TOTAL")))
    medians = [F.col(f"p50_{side}").alias(f"p50_{side}_microsec") for side in ("before", "after")]
    return found.select("statement_hash", "change_day", "score", "executions_before", "executions_after", *medians)


STATEMENT_SLOWDOWNS_SQL = f"""
WITH runs AS (
  SELECT statement_hash, CAST(start_time AS DATE) AS day, duration_microsec AS took, count(*) AS n
  FROM statements WHERE {TOTAL_OPERATIONS_SQL} AND statement_hash IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT a.statement_hash, a.day AS earlier, b.day AS later, sum(a.n * b.n * sign(b.took - a.took)) AS score
  FROM runs a JOIN runs b ON a.statement_hash = b.statement_hash AND a.day < b.day GROUP BY ALL
), scores AS (
  SELECT d.statement_hash, d.day, sum(score) AS score FROM (SELECT DISTINCT statement_hash, day FROM runs) d
  JOIN pairs p ON p.statement_hash = d.statement_hash AND p.earlier < d.day AND p.later >= d.day GROUP BY ALL
), changes AS (
  SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY statement_hash ORDER BY abs(score) DESC, day) = 1
)
SELECT c.statement_hash, c.day AS change_day, CAST(any_value(c.score) AS DECIMAL(38, 0)) AS score,
       count(*) FILTER (start_time < c.day) AS executions_before, count(*) FILTER (start_time >= c.day) AS executions_after,
       quantile_disc(duration_microsec, 0.5) FILTER (start_time < c.day) AS p50_before_microsec,
       quantile_disc(duration_microsec, 0.5) FILTER (start_time >= c.day) AS p50_after_microsec
FROM changes c JOIN statements s ON s.statement_hash = c.statement_hash AND {TOTAL_OPERATIONS_SQL} GROUP BY c.statement_hash, c.day
"""
