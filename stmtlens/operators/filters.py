"""Statement selection: the time window and the attribute filters.

All filters are plain predicates on the scanned columns, so Catalyst pushes
the comparable ones into the Parquet scan and folds away the disabled ones
(their settings are literals).
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtlens.functions.settings import LimitColumn, SettingColumns, whole_limit
from stmtlens.functions.text import PatternColumns, like, sql_prefix
from stmtlens.functions.timelabels import micros
from stmtlens.spec import TOTAL_OPERATIONS, ReportSpec, last_days_window

GIB = 1073741824


def _instant(value: dt.datetime | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def started_between(df: DataFrame, begin: dt.datetime | Column, end: dt.datetime | Column) -> Column:
    """Whether a statement started in ``[begin, end]``, both ends inclusive.

    On a loaded log the window is also put on its date and its microseconds, so
    that whole partitions and row groups are skipped.
    """
    low, high = _instant(begin), _instant(end)
    condition = F.col("start_time").between(low, high)
    if "start_micros" in df.columns:
        condition = F.col("start_micros").between(micros(low), micros(high)) & condition
    if "start_date" in df.columns:
        condition = F.col("start_date").between(F.to_date(low), F.to_date(high)) & condition
    return condition


def in_window(df: DataFrame, begin: dt.datetime | Column, end: dt.datetime | Column) -> DataFrame:
    """Statements that started in ``[begin, end]``, both ends inclusive."""
    return df.where(started_between(df, begin, end))


def last_days(df: DataFrame, now: dt.datetime, days: int = 2) -> DataFrame:
    """Rows from midnight ``days`` days before ``now`` to midnight of ``now``'s day."""
    begin, end = last_days_window(now, days)
    return in_window(df, begin, end)


def operation_filter(operations: Column | str) -> Column:
    """``TOTAL`` keeps the seven total steps, ``%`` keeps all, and an operation
    also passes when it is a non-empty substring of the setting text."""
    op = F.col("operation")
    if isinstance(operations, str):
        if operations == "%":
            return F.lit(True)
        named = op.isin(*TOTAL_OPERATIONS) if operations == "TOTAL" else F.lit(False)
        return named | (F.lit(operations).contains(op) & (F.length(op) > 0))
    return (
        ((operations == "TOTAL") & op.isin(*TOTAL_OPERATIONS))
        | (operations.contains(op) & (F.length(op) > 0))
        | (operations == "%")
    )


def _num(value) -> Column:
    return value if isinstance(value, Column) else F.lit(-1 if value is None else value)


def _bounded(column: str, limit: Column | float | None, unit: int, least: bool) -> Column:
    """The whole number in ``column`` is at least, or at most, ``limit`` units.

    The limit is turned into a whole number exactly, from its decimal text, so that
    rows on the boundary count and a literal limit reaches the scan.
    """
    if isinstance(limit, LimitColumn):
        return limit.whole.isNull() | (F.col(column) >= limit.whole if least else F.col(column) <= limit.whole)
    if isinstance(limit, Column):
        whole = whole_limit(limit, unit, least)
        return (limit == -1) | (F.col(column) >= whole if least else F.col(column) <= whole)
    if limit is None or limit == -1:
        return F.lit(True)
    exact = Decimal(str(limit)) * unit
    whole = F.lit(int(exact.to_integral_value(ROUND_CEILING if least else ROUND_FLOOR))).cast("bigint")
    return F.col(column) >= whole if least else F.col(column) <= whole


def host_matches(pattern: Column | str) -> Column:
    """Host LIKE pattern, case-sensitive; NULL hosts never match."""
    return like(F.col("host"), pattern)


def hash_matches(pattern: Column | str) -> Column:
    """Statement hash LIKE pattern; NULL hashes never match."""
    return like(F.col("statement_hash"), pattern)


def connection_is(conn_id: Column | int | None) -> Column:
    """One connection id; off (None or -1) keeps every row, NULL ids included."""
    c = _num(conn_id)
    return (c == -1) | (F.col("connection_id") == c)


def app_user_matches(pattern: Column | str) -> Column:
    """Application user LIKE pattern; NULL never matches."""
    return like(F.col("app_user"), pattern)


def db_user_matches(pattern: Column | str) -> Column:
    """Database user LIKE pattern; NULL never matches."""
    return like(F.col("db_user"), pattern)


def source_matches(pattern: Column | str) -> Column:
    """Application source LIKE pattern, a NULL source read as empty text."""
    return like(F.coalesce(F.col("application_source"), F.lit("")), pattern)


def memory_between(min_gb: Column | float | None, max_gb: Column | float | None) -> Column:
    """Raw memory in GiB within the bounds that are on (no garbage guard)."""
    return _bounded("memory_size", min_gb, GIB, least=True) & _bounded("memory_size", max_gb, GIB, least=False)


def lasted_at_least(min_duration_s: Column | float | None) -> Column:
    """A single execution lasted at least this many seconds."""
    return _bounded("duration_microsec", min_duration_s, 1000000, least=True)


def error_text_matches(pattern: Column | str) -> Column:
    """Error text LIKE pattern, a NULL text read as empty text."""
    return like(F.coalesce(F.col("error_text"), F.lit("")), pattern)


def error_code_is(error_code: Column | int | None) -> Column:
    """One error code; off (None or -1) keeps every row."""
    c = _num(error_code)
    return (c == -1) | (F.col("error_code") == c)


def errors_only(only_errors: Column | bool) -> Column:
    """Failed statements (a non-zero code) when on."""
    flag = only_errors if isinstance(only_errors, Column) else F.lit(bool(only_errors))
    return ~flag | (F.col("error_code") != 0)


def sql_text_matches(pattern: Column | str, prefix: Column | None = None) -> Column:
    """Case-insensitive LIKE over the first 5,000 characters of the SQL text.

    ``prefix`` is that 5,000-character prefix when the rows already carry it.
    """
    if isinstance(pattern, str):
        upper = pattern.upper()
    elif isinstance(pattern, PatternColumns):
        upper = pattern  # prepared upper-cased with its report
    else:
        upper = F.upper(pattern)
    text = sql_prefix(F.col("statement_string")) if prefix is None else prefix
    return like(F.upper(text), upper)


def attribute_filter(s: SettingColumns, searched: Column | None = None) -> Column:
    """The conjunction of every attribute filter of the report.

    ``searched`` tells whether the SQL text matches, on rows that no longer carry it.
    """
    return (
        host_matches(s.host)
        & hash_matches(s.statement_hash)
        & connection_is(s.conn_id)
        & operation_filter(s.operations)
        & app_user_matches(s.app_user)
        & db_user_matches(s.db_user)
        & source_matches(s.app_source)
        & memory_between(s.min_mem_gb, s.max_mem_gb)
        & lasted_at_least(s.min_duration_s)
        & error_text_matches(s.error_text)
        & error_code_is(s.error_code)
        & errors_only(s.only_errors)
        & (sql_text_matches(s.sql_pattern) if searched is None else searched)
    )


def select_statements(statements: DataFrame, spec: ReportSpec | SettingColumns) -> DataFrame:
    """The statements a report looks at: its window plus every attribute filter.

    The window is on server time: its bounds move by the UTC shift, not the column.
    """
    s = SettingColumns.from_spec(spec) if isinstance(spec, ReportSpec) else spec
    begin, end = (F.timestamp_add("SECOND", s.shift, bound) for bound in (s.begin, s.end))
    return statements.where(started_between(statements, begin, end) & attribute_filter(s))


def filter_statements(statements: DataFrame, spec: ReportSpec) -> DataFrame:
    """The attribute filters alone, without the time window."""
    return statements.where(attribute_filter(SettingColumns.from_spec(spec)))
