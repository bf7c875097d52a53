"""The shipped report run and helpers shared by the named queries.

The shipped run is the weekly Monday job: ``now`` is Monday 2026-02-16
02:00:00 server time and the window is the two days before midnight, from
2026-02-14 00:00:00 to 2026-02-16 00:00:00, inclusive at both ends.

Every named query takes ``(spark, folder)``, where ``folder`` holds the tables
as ``<name>.parquet``.  Where a query's result can be stated in SQL, the
module next to it keeps that SQL (DuckDB dialect, tables as views of the same
names) as a top-level constant, and the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stmtlens.sources.tables import (
    read_locations,
    read_network_io,
    read_report_runs,
    read_report_specs,
    read_statements,
)
from stmtlens.spec import ReportSpec

SHIPPED_NOW = dt.datetime(2026, 2, 16, 2, 0, 0)


def shipped_spec(**changes) -> ReportSpec:
    """The shipped settings at the shipped ``now``, with ``changes`` applied."""
    return ReportSpec(now=SHIPPED_NOW, **changes)


def whole_log_spec(**changes) -> ReportSpec:
    """Shipped settings over the whole log (bounds MIN and MAX)."""
    return ReportSpec(begin_time="MIN", end_time="MAX", now=SHIPPED_NOW, **changes)


def statements(spark: SparkSession, folder: str) -> DataFrame:
    return read_statements(spark, f"{folder}/statements.parquet")


def network_io(spark: SparkSession, folder: str) -> DataFrame:
    return read_network_io(spark, f"{folder}/network_io.parquet")


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_locations(spark, f"{folder}/locations.parquet")


def report_specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_report_specs(spark, f"{folder}/report_specs.parquet")


def report_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_report_runs(spark, f"{folder}/report_runs.parquet")


# --- SQL building blocks for the reference queries (DuckDB dialect) ---------

# The shipped selection: window, TOTAL operations and the '%' patterns that
# drop NULL hosts, hashes, users and texts.
TOTAL_OPERATIONS_SQL = (
    "(operation IN ('AGGREGATED_EXECUTION', 'CALL', 'EXECUTE', 'EXECUTE_DDL', 'INSERT', 'UPDATE', 'DELETE')"
    " OR (length(operation) > 0 AND strpos('TOTAL', operation) > 0))"
)
NOT_NULL_SQL = (
    "host IS NOT NULL AND statement_hash IS NOT NULL AND app_user IS NOT NULL"
    " AND db_user IS NOT NULL AND statement_string IS NOT NULL"
)
SHIPPED_WINDOW_SQL = "start_time BETWEEN TIMESTAMP '2026-02-14 00:00:00' AND TIMESTAMP '2026-02-16 00:00:00'"
SHIPPED_SELECTION_SQL = f"SELECT * FROM statements WHERE {SHIPPED_WINDOW_SQL} AND {TOTAL_OPERATIONS_SQL} AND {NOT_NULL_SQL}"
WHOLE_LOG_SELECTION_SQL = f"SELECT * FROM statements WHERE {TOTAL_OPERATIONS_SQL} AND {NOT_NULL_SQL}"


def network_counted_sql(selection_sql: str) -> str:
    """Selected statements repeated once per matching network row."""
    return (
        f"SELECT s.*, n.server_duration FROM ({selection_sql}) s LEFT JOIN network_io n"
        " ON n.host = s.host AND n.port = s.port AND n.message_id = s.network_message_id"
        " AND n.connection_id = s.connection_id"
    )


def cut2_sql(numerator: str, denominator: str) -> str:
    """Exact quotient truncated toward zero to two places, as DECIMAL(18,2)."""
    return f"CAST(CAST((CAST({numerator} AS HUGEINT) * 100) // ({denominator}) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))"


def error_label_sql(code: str = "error_code", text: str = "error_text") -> str:
    return f"CASE WHEN {text} = '' THEN CAST({code} AS VARCHAR) ELSE CAST({code} AS VARCHAR) || ' (' || {text} || ')' END"


CLEAN_CPU_SQL = "CASE WHEN cpu_time BETWEEN 0 AND 1073741824000000 THEN cpu_time ELSE 0 END"
CLEAN_RECORDS_SQL = "CASE WHEN records BETWEEN 0 AND 100000000000 THEN records ELSE 0 END"
CLEAN_MEMORY_SQL = "CASE WHEN memory_size >= 1073741824000000 THEN 0 ELSE memory_size END"
STATEMENT_COLUMNS_SQL = (
    "start_time, host, port, connection_id, statement_hash, operation, app_user, db_user,"
    " application_source, error_code, error_text, parameters, duration_microsec, cpu_time,"
    " lock_wait_duration, records, memory_size, statement_string, statement_execution_id, network_message_id"
)
