"""The typed report's columns and the text formatting of the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 23 report columns, in report order.
REPORT_COLUMNS = (
    "start_time",
    "host",
    "conn_id",
    "statement_hash",
    "executions",
    "elapsed_ms",
    "cpu_ms",
    "ela_per_exec_ms",
    "srv_per_exec_ms",
    "rec_per_exec",
    "lock_per_exec_ms",
    "cpu_per_exec_ms",
    "mem_used_gb",
    "mem_per_exec_gb",
    "operation",
    "app_source",
    "app_user",
    "db_user",
    "error",
    "sql_len",
    "sql_text",
    "bind_values",
    "location_statistics",
)

# Right-aligned columns and their minimum widths in the text report.
PADDED_WIDTHS = {
    "conn_id": 10,
    "executions": 10,
    "elapsed_ms": 14,
    "cpu_ms": 10,
    "ela_per_exec_ms": 15,
    "srv_per_exec_ms": 15,
    "rec_per_exec": 13,
    "lock_per_exec_ms": 16,
    "cpu_per_exec_ms": 15,
    "mem_used_gb": 11,
    "mem_per_exec_gb": 15,
    "sql_len": 7,
}


def pad_left(text: Column, width: int) -> Column:
    """Right-align with blanks to ``width``; longer values are never cut."""
    return F.lpad(text, F.greatest(F.lit(width), F.length(text)), " ")


def format_report(typed: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Turn a typed report into text columns, in report order.

    Numbers keep two decimals and are right-aligned; a missing server time
    shows as an unpadded ``n/a`` and missing location statistics as empty
    text.  ``row_num`` is kept when present, for ordering, but is not a
    report column; ``keys`` (such as a run id) are kept in front.
    """
    columns = [F.col(k) for k in keys]
    for name in REPORT_COLUMNS:
        value = F.col(name).cast("string")
        if name in PADDED_WIDTHS:
            value = pad_left(value, PADDED_WIDTHS[name])
        if name == "srv_per_exec_ms":
            value = F.coalesce(value, F.lit("n/a"))
        if name == "location_statistics":
            value = F.coalesce(value, F.lit(""))
        columns.append(value.alias(name))
    if "row_num" in typed.columns:
        columns.append(F.col("row_num"))
    return typed.select(*columns)
