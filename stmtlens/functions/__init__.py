"""Column expressions used by the report: guards, labels, text and exact decimals.

Every function here maps Columns to a Column built from Spark's own functions,
so it runs inside whole-stage code generation on the executors.
"""

from stmtlens.functions.decimals import cut2, exact_div, truncated_int
from stmtlens.functions.guards import clean_cpu, clean_memory, clean_records
from stmtlens.functions.text import (
    abbreviate_sql,
    error_label,
    like,
    sql_prefix,
    uniform_or_various,
)
from stmtlens.functions.timelabels import (
    event_time,
    slice_label,
    slice_start,
    time_label,
    timestamp_text,
)

__all__ = [
    "abbreviate_sql",
    "clean_cpu",
    "clean_memory",
    "clean_records",
    "cut2",
    "error_label",
    "event_time",
    "exact_div",
    "like",
    "slice_label",
    "slice_start",
    "sql_prefix",
    "time_label",
    "timestamp_text",
    "truncated_int",
    "uniform_or_various",
]
