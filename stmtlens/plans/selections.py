"""Row-level selections of the statement log: the filters and the windows.

Each query returns the kept rows of ``statements`` with their 20 columns
unchanged; repeated rows stay repeated.  Only the named filter applies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtlens.functions.timelabels import event_time
from stmtlens.operators import filters as flt
from stmtlens.operators.filters import select_statements
from stmtlens.plans.shipped import (
    SHIPPED_NOW,
    SHIPPED_SELECTION_SQL,
    STATEMENT_COLUMNS_SQL,
    shipped_spec,
    statements,
)
from stmtlens.sources.tables import STATEMENTS_SCHEMA
from stmtlens.spec import ReportSpec, last_days_window, resolve_window


def _keep(spark: SparkSession, folder: str, condition) -> DataFrame:
    return statements(spark, folder).where(condition).select(*STATEMENTS_SCHEMA.fieldNames())


def filter_host_hash(spark: SparkSession, folder: str, host: str = "dbn-a%", statement_hash: str = "0%") -> DataFrame:
    """Statements whose host and hash match LIKE patterns (case-sensitive, NULL drops)."""
    return _keep(spark, folder, flt.host_matches(host) & flt.hash_matches(statement_hash))


FILTER_HOST_HASH_SQL = f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements WHERE host LIKE 'dbn-a%' AND statement_hash LIKE '0%'"


def filter_connection(spark: SparkSession, folder: str, conn_id: int = 200001) -> DataFrame:
    """Statements of one connection (here the shared batch connection)."""
    return _keep(spark, folder, flt.connection_is(conn_id))


FILTER_CONNECTION_SQL = f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements WHERE connection_id = 200001"


def filter_operations(spark: SparkSession, folder: str, operations: str = "EXECUTE_DDL,SELECT") -> DataFrame:
    """Statements whose operation is named by the setting, matching by substring."""
    return _keep(spark, folder, flt.operation_filter(operations))


FILTER_OPERATIONS_SQL = (
    f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements"
    " WHERE length(operation) > 0 AND strpos('EXECUTE_DDL,SELECT', operation) > 0"
)


def filter_users(spark: SparkSession, folder: str, app_user: str = "BATCH%", db_user: str = "SVC_E%") -> DataFrame:
    """Statements whose application and database users match LIKE patterns."""
    return _keep(spark, folder, flt.app_user_matches(app_user) & flt.db_user_matches(db_user))


FILTER_USERS_SQL = f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements WHERE app_user LIKE 'BATCH%' AND db_user LIKE 'SVC_E%'"


def filter_source(spark: SparkSession, folder: str, app_source: str = "C:\\jobs\\%") -> DataFrame:
    """Statements whose application source matches, a NULL source read as ''."""
    return _keep(spark, folder, flt.source_matches(app_source))


FILTER_SOURCE_SQL = (
    f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements WHERE coalesce(application_source, '') LIKE 'C:\\jobs\\%'"
)


def filter_memory(spark: SparkSession, folder: str, min_mem_gb: float = 1, max_mem_gb: float = 4) -> DataFrame:
    """Statements whose raw memory in GiB lies within the bounds."""
    return _keep(spark, folder, flt.memory_between(min_mem_gb, max_mem_gb))


FILTER_MEMORY_SQL = f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements WHERE memory_size BETWEEN 1073741824 AND 4294967296"


def filter_min_duration(spark: SparkSession, folder: str, min_duration_s: float = 2.5) -> DataFrame:
    """Statements whose single execution lasted at least this many seconds."""
    return _keep(spark, folder, flt.lasted_at_least(min_duration_s))


FILTER_MIN_DURATION_SQL = f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements WHERE duration_microsec >= 2500000"


def filter_errors(spark: SparkSession, folder: str, error_text: str = "%rolled back%") -> DataFrame:
    """Failed statements whose error text matches a pattern."""
    return _keep(spark, folder, flt.errors_only(True) & flt.error_text_matches(error_text))


FILTER_ERRORS_SQL = (
    f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements"
    " WHERE error_code <> 0 AND coalesce(error_text, '') LIKE '%rolled back%'"
)


def filter_error_code(spark: SparkSession, folder: str, error_code: int = 613) -> DataFrame:
    """Statements with one error code."""
    return _keep(spark, folder, flt.error_code_is(error_code))


FILTER_ERROR_CODE_SQL = f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements WHERE error_code = 613"


def filter_sql_text(spark: SparkSession, folder: str, sql_pattern: str = "%fin_ledger%") -> DataFrame:
    """Statements whose first 5,000 text characters match, ignoring case."""
    return _keep(spark, folder, flt.sql_text_matches(sql_pattern))


FILTER_SQL_TEXT_SQL = (
    f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements"
    " WHERE upper(substring(statement_string, 1, 5000)) LIKE upper('%fin_ledger%')"
)


def _window(spark: SparkSession, folder: str, begin: dt.datetime, end: dt.datetime) -> DataFrame:
    return flt.in_window(statements(spark, folder), begin, end).select(*STATEMENTS_SCHEMA.fieldNames())


def window_last_days(spark: SparkSession, folder: str, now: dt.datetime = SHIPPED_NOW, days: int = 2) -> DataFrame:
    """Midnight ``days`` days before ``now`` up to midnight of ``now``'s day."""
    return _window(spark, folder, *last_days_window(now, days))


WINDOW_LAST_DAYS_SQL = f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements WHERE start_time BETWEEN TIMESTAMP '2026-02-14 00:00:00' AND TIMESTAMP '2026-02-16 00:00:00'"


def window_absolute(
    spark: SparkSession, folder: str, begin_time: str = "2026/02/09 08:30:00", end_time: str = "2026/02/10 17:45:30"
) -> DataFrame:
    """Between two literal ``YYYY/MM/DD HH24:MI:SS`` bounds."""
    return _window(spark, folder, *resolve_window(begin_time, end_time, None))


WINDOW_ABSOLUTE_SQL = f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements WHERE start_time BETWEEN TIMESTAMP '2026-02-09 08:30:00' AND TIMESTAMP '2026-02-10 17:45:30'"


def window_open_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Between MIN and MAX: every row with a start time."""
    return _window(spark, folder, *resolve_window("MIN", "MAX", None))


WINDOW_OPEN_BOUNDS_SQL = f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements WHERE start_time BETWEEN TIMESTAMP '1000-01-01 00:00:00' AND TIMESTAMP '9999-12-31 00:00:00'"


def window_now_relative(spark: SparkSession, folder: str, now: dt.datetime = SHIPPED_NOW) -> DataFrame:
    """The six hours before ``now`` (C-H6 to C), one captured ``now`` for both bounds."""
    return _window(spark, folder, *resolve_window("C-H6", "C", now))


WINDOW_NOW_RELATIVE_SQL = f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements WHERE start_time BETWEEN TIMESTAMP '2026-02-15 20:00:00' AND TIMESTAMP '2026-02-16 02:00:00'"


def window_anchored(spark: SparkSession, folder: str) -> DataFrame:
    """Two anchored windows, E-D1 before a literal end and B+M90 after a literal
    begin; a row inside both appears once."""
    b1, e1 = resolve_window("E-D1", "2026/02/15 00:00:00", None)
    b2, e2 = resolve_window("2026/02/20 12:00:00", "B+M90", None)
    log = statements(spark, folder)
    either = flt.started_between(log, b1, e1) | flt.started_between(log, b2, e2)
    return log.where(either).select(*STATEMENTS_SCHEMA.fieldNames())


WINDOW_ANCHORED_SQL = (
    f"SELECT {STATEMENT_COLUMNS_SQL} FROM statements WHERE"
    " start_time BETWEEN TIMESTAMP '2026-02-14 00:00:00' AND TIMESTAMP '2026-02-15 00:00:00'"
    " OR start_time BETWEEN TIMESTAMP '2026-02-20 12:00:00' AND TIMESTAMP '2026-02-20 13:30:00'"
)


def window_utc(spark: SparkSession, folder: str, utc_offset_seconds: int = 3600) -> DataFrame:
    """UTC mode: report time is server time minus the fixed offset.

    The offset moves the two bounds, so the scan filter stays on the stored
    column; ``event_time`` is added for the kept rows.
    """
    spec = ReportSpec(
        begin_time="2026/02/14 00:00:00", end_time="2026/02/16 00:00:00",
        timezone="UTC", utc_offset_seconds=utc_offset_seconds,
    )
    begin, end = spec.window()
    shift = dt.timedelta(seconds=spec.utc_shift_seconds)
    kept = _window(spark, folder, begin + shift, end + shift)
    return kept.withColumn("event_time", event_time(F.col("start_time"), spec.utc_shift_seconds))


WINDOW_UTC_SQL = (
    f"SELECT {STATEMENT_COLUMNS_SQL}, start_time - INTERVAL 3600 SECOND AS event_time FROM statements"
    " WHERE start_time - INTERVAL 3600 SECOND BETWEEN TIMESTAMP '2026-02-14 00:00:00' AND TIMESTAMP '2026-02-16 00:00:00'"
)


def statement_selection_default(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the shipped report looks at: its window and all default filters."""
    return select_statements(statements(spark, folder), shipped_spec()).select(*STATEMENTS_SCHEMA.fieldNames())


STATEMENT_SELECTION_DEFAULT_SQL = f"SELECT {STATEMENT_COLUMNS_SQL} FROM ({SHIPPED_SELECTION_SQL})"
