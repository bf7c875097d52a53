"""Garbage guards for the statement log's metric columns.

The log sometimes holds -1 or absurdly large values.  The report keeps such a
row but counts the value as 0.  The limits differ on purpose: CPU and records
keep the limit itself, memory zeroes it, and memory lets negatives and NULL
through unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stmtlens.spec import CPU_LIMIT, MEMORY_LIMIT, RECORDS_LIMIT


def clean_cpu(cpu_time: Column) -> Column:
    """CPU time in [0, 10^6 GiB-microseconds], else 0; NULL gives 0."""
    return F.when(cpu_time.between(0, CPU_LIMIT), cpu_time).otherwise(F.lit(0).cast("bigint"))


def clean_records(records: Column) -> Column:
    """Record count in [0, 10^11], else 0; NULL gives 0."""
    return F.when(records.between(0, RECORDS_LIMIT), records).otherwise(F.lit(0).cast("bigint"))


def clean_memory(memory_size: Column) -> Column:
    """0 from 10^6 GiB up; negatives and NULL pass through."""
    return F.when(memory_size >= MEMORY_LIMIT, F.lit(0).cast("bigint")).otherwise(memory_size)


def clean_cpu_sql(column: str) -> str:
    """SQL text of :func:`clean_cpu` for a named column."""
    return f"CASE WHEN {column} BETWEEN 0 AND {CPU_LIMIT} THEN {column} ELSE CAST(0 AS BIGINT) END"


def clean_records_sql(column: str) -> str:
    """SQL text of :func:`clean_records` for a named column."""
    return f"CASE WHEN {column} BETWEEN 0 AND {RECORDS_LIMIT} THEN {column} ELSE CAST(0 AS BIGINT) END"


def clean_memory_sql(column: str) -> str:
    """SQL text of :func:`clean_memory` for a named column."""
    return f"CASE WHEN {column} >= {MEMORY_LIMIT} THEN CAST(0 AS BIGINT) ELSE {column} END"
