"""Grouped reports: cost per dimension, per time bucket and whole-window totals.

Each query is the report engine with one setting changed, projected to the
columns that answer its question.  Unless noted, a statement counts once per
matching network row (and once if none matches), as the report counts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtlens.plans.report import grouped_report
from stmtlens.plans.shipped import (
    CLEAN_CPU_SQL,
    CLEAN_MEMORY_SQL,
    CLEAN_RECORDS_SQL,
    NOT_NULL_SQL,
    SHIPPED_SELECTION_SQL,
    SHIPPED_WINDOW_SQL,
    TOTAL_OPERATIONS_SQL,
    WHOLE_LOG_SELECTION_SQL,
    cut2_sql,
    error_label_sql,
    locations,
    network_counted_sql,
    network_io,
    shipped_spec,
    statements,
    whole_log_spec,
)
from stmtlens.spec import ReportSpec

SHIPPED_COUNTED_SQL = network_counted_sql(SHIPPED_SELECTION_SQL)
WHOLE_LOG_COUNTED_SQL = network_counted_sql(WHOLE_LOG_SELECTION_SQL)
ELAPSED_SQL = cut2_sql("sum(duration_microsec)", "1000")
SQL_LEN_SQL = "CAST(sum(length(statement_string)) // count(statement_string) AS BIGINT)"


def _groups(
    spark: SparkSession, folder: str, spec: ReportSpec, with_network: bool = True, with_locations: bool = False
) -> DataFrame:
    return grouped_report(
        statements(spark, folder),
        network_io(spark, folder) if with_network else None,
        locations(spark, folder) if with_locations else None,
        spec,
    )


def by_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Total cost per statement hash over the shipped window."""
    g = _groups(spark, folder, shipped_spec(aggregate_by="HASH"))
    return g.select("statement_hash", "executions", "elapsed_ms", "cpu_ms", "mem_used_gb", "sql_len")


BY_HASH_SQL = f"""
SELECT statement_hash, count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms,
       {cut2_sql(f"sum({CLEAN_CPU_SQL})", "1000")} AS cpu_ms,
       {cut2_sql(f"sum({CLEAN_MEMORY_SQL})", "1073741824")} AS mem_used_gb,
       {SQL_LEN_SQL} AS sql_len
FROM ({SHIPPED_COUNTED_SQL}) GROUP BY statement_hash
"""


def by_host_user(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per host and application user, with time and lock wait per execution."""
    g = _groups(spark, folder, shipped_spec(aggregate_by="HOST,APP_USER"))
    return g.select("host", "app_user", "executions", "elapsed_ms", "ela_per_exec_ms", "lock_per_exec_ms")


BY_HOST_USER_SQL = f"""
SELECT host, app_user, count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms,
       {cut2_sql("sum(duration_microsec)", "count(*) * 1000")} AS ela_per_exec_ms,
       {cut2_sql("sum(lock_wait_duration)", "count(*) * 1000")} AS lock_per_exec_ms
FROM ({SHIPPED_COUNTED_SQL}) GROUP BY host, app_user
"""


def by_connection(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per connection, with server-side network time per execution."""
    g = _groups(spark, folder, shipped_spec(aggregate_by="CONN_ID"))
    return g.select("conn_id", "executions", "elapsed_ms", "srv_per_exec_ms")


BY_CONNECTION_SQL = f"""
SELECT CAST(connection_id AS VARCHAR) AS conn_id, count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms,
       {cut2_sql("sum(server_duration)", "count(*) * 1000")} AS srv_per_exec_ms
FROM ({SHIPPED_COUNTED_SQL}) GROUP BY connection_id
"""


def by_operation(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per operation over every step kind (operations '%')."""
    g = _groups(spark, folder, shipped_spec(aggregate_by="OPERATION", operations="%"))
    return g.select("operation", "executions", "elapsed_ms", "cpu_per_exec_ms")


BY_OPERATION_SQL = f"""
SELECT operation, count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms,
       {cut2_sql(f"sum({CLEAN_CPU_SQL})", "count(*) * 1000")} AS cpu_per_exec_ms
FROM ({network_counted_sql(f"SELECT * FROM statements WHERE {SHIPPED_WINDOW_SQL} AND {NOT_NULL_SQL}")})
GROUP BY operation
"""


def by_error(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per error label: the code, or the code with its text in parentheses."""
    g = _groups(spark, folder, shipped_spec(aggregate_by="ERROR"))
    return g.select("error", "executions", "elapsed_ms")


BY_ERROR_SQL = f"""
SELECT error, count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms
FROM (SELECT *, {error_label_sql()} AS error FROM ({SHIPPED_COUNTED_SQL})) GROUP BY error
"""


def by_source_binds(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per application source and bind values, with records per execution."""
    g = _groups(spark, folder, shipped_spec(aggregate_by="SOURCE,BINDS"))
    return g.select("app_source", "bind_values", "executions", "rec_per_exec")


BY_SOURCE_BINDS_SQL = f"""
SELECT application_source AS app_source, parameters AS bind_values, count(*) AS executions,
       {cut2_sql(f"sum({CLEAN_RECORDS_SQL})", "count(*)")} AS rec_per_exec
FROM ({SHIPPED_COUNTED_SQL}) GROUP BY application_source, parameters
"""


def by_db_user(spark: SparkSession, folder: str) -> DataFrame:
    """Guarded memory per database user, total and per execution."""
    g = _groups(spark, folder, shipped_spec(aggregate_by="DB_USER"))
    return g.select("db_user", "executions", "mem_used_gb", "mem_per_exec_gb")


BY_DB_USER_SQL = f"""
SELECT db_user, count(*) AS executions,
       {cut2_sql(f"sum({CLEAN_MEMORY_SQL})", "1073741824")} AS mem_used_gb,
       {cut2_sql(f"sum({CLEAN_MEMORY_SQL})", "count(*) * 1073741824")} AS mem_per_exec_gb
FROM ({SHIPPED_COUNTED_SQL}) GROUP BY db_user
"""


def grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """Every dimension collapsed: one total row, or none for an empty window."""
    g = _groups(spark, folder, shipped_spec(aggregate_by=""))
    return g.select("executions", "elapsed_ms", F.col("representative_sql").alias("sql_text"))


GRAND_TOTAL_SQL = f"""
SELECT count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms,
       CASE WHEN min(substring(statement_string, 1, 5000)) = max(substring(statement_string, 1, 5000))
            THEN ltrim(min(substring(statement_string, 1, 5000)), ' ') ELSE 'various' END AS sql_text
FROM ({SHIPPED_COUNTED_SQL}) HAVING count(*) > 0
"""


def collapsed_dimension_labels(spark: SparkSession, folder: str, host: str = "dbn-a%") -> DataFrame:
    """Group by hash under a host filter and show what collapsed dimensions read."""
    g = _groups(spark, folder, shipped_spec(aggregate_by="HASH", host=host))
    return g.select(
        "start_time", "host", "conn_id", "statement_hash", "operation", "app_user", "db_user",
        "app_source", "error", "bind_values", "executions",
    )


COLLAPSED_DIMENSION_LABELS_SQL = f"""
SELECT 'any' AS start_time, 'dbn-a%' AS host, 'any' AS conn_id, statement_hash, 'TOTAL' AS operation,
       'any' AS app_user, 'any' AS db_user, 'any' AS app_source, 'any' AS error, 'any' AS bind_values,
       count(*) AS executions
FROM ({network_counted_sql(SHIPPED_SELECTION_SQL + " AND host LIKE 'dbn-a%'")}) GROUP BY statement_hash
"""


def representative_sql_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per hash, the SQL text when all executions agree on 5,000 characters, else 'various'."""
    g = _groups(spark, folder, shipped_spec(aggregate_by="HASH"), with_network=False)
    return g.select("statement_hash", F.col("representative_sql").alias("sql_text"))


REPRESENTATIVE_SQL_TEXT_SQL = f"""
SELECT statement_hash,
       CASE WHEN min(substring(statement_string, 1, 5000)) = max(substring(statement_string, 1, 5000))
            THEN ltrim(min(substring(statement_string, 1, 5000)), ' ') ELSE 'various' END AS sql_text
FROM ({SHIPPED_SELECTION_SQL}) GROUP BY statement_hash
"""

# Location summary per execution id other than 0 (shared by several queries).
LOCATION_SUMMARY_SQL = """
WITH peaks AS (
  SELECT statement_execution_id, execution_host, execution_port, max(memory_size) AS peak
  FROM locations WHERE statement_execution_id <> 0 GROUP BY ALL),
items AS (
  SELECT statement_execution_id, peak, execution_host, execution_port,
         CAST(CAST(round(peak / 1048576) AS BIGINT) AS VARCHAR) || ' MB (' || execution_host || ':'
           || CAST(execution_port AS VARCHAR) || ')' AS item
  FROM peaks WHERE peak IS NOT NULL AND execution_host IS NOT NULL AND execution_port IS NOT NULL)
SELECT ids.statement_execution_id,
       string_agg(items.item, ';' ORDER BY items.peak DESC, items.execution_host, items.execution_port)
         AS location_statistics
FROM (SELECT DISTINCT statement_execution_id FROM peaks) ids
LEFT JOIN items USING (statement_execution_id)
GROUP BY ids.statement_execution_id
"""


def representative_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Per hash, the common location summary, 'various' when executions differ."""
    g = _groups(spark, folder, shipped_spec(aggregate_by="HASH"), with_network=False, with_locations=True)
    return g.select("statement_hash", "location_statistics")


REPRESENTATIVE_LOCATIONS_SQL = f"""
WITH summary AS ({LOCATION_SUMMARY_SQL})
SELECT s.statement_hash,
       CASE WHEN min(m.location_statistics) IS NULL THEN NULL
            WHEN min(m.location_statistics) = max(m.location_statistics) THEN min(m.location_statistics)
            ELSE 'various' END AS location_statistics
FROM ({SHIPPED_SELECTION_SQL}) s LEFT JOIN summary m
  ON m.statement_execution_id = s.statement_execution_id AND s.statement_execution_id <> 0
GROUP BY s.statement_hash
"""


def filter_min_text_length(spark: SparkSession, folder: str, min_sql_text_length: float = 5000) -> DataFrame:
    """Hash groups whose unrounded average text length reaches a minimum."""
    g = _groups(spark, folder, shipped_spec(aggregate_by="HASH", min_sql_text_length=min_sql_text_length))
    return g.select("statement_hash", "executions", "sql_len")


FILTER_MIN_TEXT_LENGTH_SQL = f"""
SELECT statement_hash, count(*) AS executions, {SQL_LEN_SQL} AS sql_len
FROM ({SHIPPED_COUNTED_SQL}) GROUP BY statement_hash HAVING avg(length(statement_string)) >= 5000
"""


def _by_time(spark: SparkSession, folder: str, spec: ReportSpec) -> DataFrame:
    return _groups(spark, folder, spec).select("start_time", "executions", "elapsed_ms")


def by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per clock hour over the shipped window."""
    return _by_time(spark, folder, shipped_spec(aggregate_by="TIME", time_aggregate_by="HOUR"))


def _time_sql(label: str, counted: str = SHIPPED_COUNTED_SQL) -> str:
    return (
        f"SELECT {label} AS start_time, count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms"
        f" FROM ({counted}) GROUP BY 1"
    )


DAY_LABEL_SQL = "strftime(start_time, '%Y/%m/%d') || ' (' || upper(strftime(start_time, '%a')) || ')'"
BY_HOUR_SQL = _time_sql("strftime(start_time, '%Y/%m/%d %H')")


def by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per calendar day over the whole log, labelled with the weekday."""
    return _by_time(spark, folder, whole_log_spec(aggregate_by="TIME", time_aggregate_by="DAY"))


BY_DAY_SQL = _time_sql(DAY_LABEL_SQL, WHOLE_LOG_COUNTED_SQL)


def by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily load profile: cost per hour of day, all days folded together."""
    return _by_time(spark, folder, whole_log_spec(aggregate_by="TIME", time_aggregate_by="HOUR_OF_DAY"))


BY_HOUR_OF_DAY_SQL = _time_sql("strftime(start_time, '%H')", WHOLE_LOG_COUNTED_SQL)


def by_time_pattern(spark: SparkSession, folder: str, pattern: str = "YYYY/MM/DD HH24:MI") -> DataFrame:
    """Cost per label of a custom time pattern in the report's tokens."""
    return _by_time(spark, folder, shipped_spec(aggregate_by="TIME", time_aggregate_by=pattern))


BY_TIME_PATTERN_SQL = _time_sql("strftime(start_time, '%Y/%m/%d %H:%M')")


def by_time_slice(spark: SparkSession, folder: str, slice_seconds: int = 900) -> DataFrame:
    """Cost per n-second slice counted from 2014-01-01 00:00:00 (TS900)."""
    return _by_time(spark, folder, shipped_spec(aggregate_by="TIME", time_aggregate_by=f"TS{slice_seconds}"))


SLICE_LABEL_SQL = (
    "strftime(TIMESTAMP '2014-01-01 00:00:00' + to_seconds("
    "date_diff('second', TIMESTAMP '2014-01-01 00:00:00', start_time)"
    " - (date_diff('second', TIMESTAMP '2014-01-01 00:00:00', start_time) % 900)), '%Y/%m/%d %H:%M:%S')"
)
BY_TIME_SLICE_SQL = _time_sql(SLICE_LABEL_SQL)


def daily_hash_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per hash and day across the whole log: executions and elapsed time."""
    g = _groups(spark, folder, whole_log_spec(aggregate_by="TIME,HASH", time_aggregate_by="DAY"))
    return g.select("start_time", "statement_hash", "executions", "elapsed_ms")


DAILY_HASH_TREND_SQL = f"""
SELECT {DAY_LABEL_SQL} AS start_time, statement_hash, count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms
FROM ({WHOLE_LOG_COUNTED_SQL}) GROUP BY 1, 2
"""


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day and operation, all days folded, every step kind."""
    spec = whole_log_spec(aggregate_by="TIME,OPERATION", time_aggregate_by="HOUR_OF_DAY", operations="%")
    return _groups(spark, folder, spec).select("start_time", "operation", "executions", "elapsed_ms", "cpu_ms")


HOURLY_LOAD_PROFILE_SQL = f"""
SELECT strftime(start_time, '%H') AS start_time, operation, count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms,
       {cut2_sql(f"sum({CLEAN_CPU_SQL})", "1000")} AS cpu_ms
FROM ({network_counted_sql(f"SELECT * FROM statements WHERE start_time IS NOT NULL AND {NOT_NULL_SQL}")})
GROUP BY 1, 2
"""


def week_over_week_hash_cost(
    spark: SparkSession,
    folder: str,
    week1: tuple[str, str] = ("2026/02/09 00:00:00", "2026/02/16 00:00:00"),
    week2: tuple[str, str] = ("2026/02/16 00:00:00", "2026/02/23 00:00:00"),
) -> DataFrame:
    """Elapsed time per hash in two consecutive weekly windows, 0 when absent.

    Two weekly reports grouped by hash, then a full outer join of the two small
    per-hash results.
    """

    def week(bounds: tuple[str, str], name: str) -> DataFrame:
        spec = shipped_spec(begin_time=bounds[0], end_time=bounds[1], aggregate_by="HASH")
        return _groups(spark, folder, spec).select("statement_hash", F.col("elapsed_ms").alias(name))

    joined = week(week1, "elapsed_ms_w1").join(week(week2, "elapsed_ms_w2"), "statement_hash", "full")
    zero = F.lit(0).cast("decimal(18,2)")
    return joined.select(
        "statement_hash",
        F.coalesce("elapsed_ms_w1", zero).alias("elapsed_ms_w1"),
        F.coalesce("elapsed_ms_w2", zero).alias("elapsed_ms_w2"),
    )


def _week_sql(begin: str, end: str) -> str:
    selection = (
        f"SELECT * FROM statements WHERE start_time BETWEEN TIMESTAMP '{begin}' AND TIMESTAMP '{end}'"
        f" AND {TOTAL_OPERATIONS_SQL} AND {NOT_NULL_SQL}"
    )
    return f"SELECT statement_hash, {ELAPSED_SQL} AS elapsed_ms FROM ({network_counted_sql(selection)}) GROUP BY 1"

WEEK_OVER_WEEK_HASH_COST_SQL = f"""
SELECT coalesce(a.statement_hash, b.statement_hash) AS statement_hash,
       coalesce(a.elapsed_ms, 0) AS elapsed_ms_w1, coalesce(b.elapsed_ms, 0) AS elapsed_ms_w2
FROM ({_week_sql("2026-02-09 00:00:00", "2026-02-16 00:00:00")}) a
FULL OUTER JOIN ({_week_sql("2026-02-16 00:00:00", "2026-02-23 00:00:00")}) b USING (statement_hash)
"""


def by_hour_utc(spark: SparkSession, folder: str, utc_offset_seconds: int = 3600) -> DataFrame:
    """Hourly cost in UTC mode: the window and the labels use server time minus
    the fixed offset (here one hour east of UTC)."""
    spec = shipped_spec(
        begin_time="2026/02/14 00:00:00", end_time="2026/02/16 00:00:00", timezone="UTC",
        utc_offset_seconds=utc_offset_seconds, aggregate_by="TIME", time_aggregate_by="HOUR",
    )
    return _by_time(spark, folder, spec)


BY_HOUR_UTC_SQL = f"""
SELECT strftime(start_time - INTERVAL 3600 SECOND, '%Y/%m/%d %H') AS start_time, count(*) AS executions,
       {ELAPSED_SQL} AS elapsed_ms
FROM ({network_counted_sql(
    "SELECT * FROM statements WHERE start_time - INTERVAL 3600 SECOND BETWEEN TIMESTAMP '2026-02-14 00:00:00'"
    f" AND TIMESTAMP '2026-02-16 00:00:00' AND {TOTAL_OPERATIONS_SQL} AND {NOT_NULL_SQL}")})
GROUP BY 1
"""


def by_time_slice_utc(spark: SparkSession, folder: str, utc_offset_seconds: int = 3600) -> DataFrame:
    """15-minute slices in UTC mode: slices are counted from 2014-01-01 on
    server time minus the fixed offset, over the same shifted window."""
    spec = shipped_spec(
        begin_time="2026/02/14 00:00:00", end_time="2026/02/16 00:00:00", timezone="UTC",
        utc_offset_seconds=utc_offset_seconds, aggregate_by="TIME", time_aggregate_by="TS900",
    )
    return _by_time(spark, folder, spec)


BY_TIME_SLICE_UTC_SQL = f"""
SELECT strftime(TIMESTAMP '2014-01-01 00:00:00' + to_seconds(
         date_diff('second', TIMESTAMP '2014-01-01 00:00:00', start_time - INTERVAL 3600 SECOND)
         - (date_diff('second', TIMESTAMP '2014-01-01 00:00:00', start_time - INTERVAL 3600 SECOND) % 900)),
         '%Y/%m/%d %H:%M:%S') AS start_time,
       count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms
FROM ({network_counted_sql(
    "SELECT * FROM statements WHERE start_time - INTERVAL 3600 SECOND BETWEEN TIMESTAMP '2026-02-14 00:00:00'"
    f" AND TIMESTAMP '2026-02-16 00:00:00' AND {TOTAL_OPERATIONS_SQL} AND {NOT_NULL_SQL}")})
GROUP BY 1
"""
