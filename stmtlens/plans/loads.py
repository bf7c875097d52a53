"""Loading the raw log tables into typed catalog tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from stmtlens.functions.guards import clean_cpu_sql, clean_memory_sql, clean_records_sql
from stmtlens.sources.loads import load_locations, load_network_io, load_statement_log
from stmtlens.sources.retention import create_totals, read_totals, thin_out

STATEMENT_LOG_TABLE = "stmtlens_statement_log"
NETWORK_IO_TABLE = "stmtlens_network_io"
LOCATIONS_TABLE = "stmtlens_locations"


def statement_log_load(spark: SparkSession, folder: str, table: str = STATEMENT_LOG_TABLE) -> DataFrame:
    """The raw statement log as a typed table partitioned by ``start_date``."""
    return load_statement_log(spark, f"{folder}/statements.parquet", table).drop("start_micros")


def network_io_load(spark: SparkSession, folder: str, table: str = NETWORK_IO_TABLE) -> DataFrame:
    """The raw network timings as a typed table."""
    return load_network_io(spark, f"{folder}/network_io.parquet", table)


def location_stats_load(spark: SparkSession, folder: str, table: str = LOCATIONS_TABLE) -> DataFrame:
    """The raw per-location memory samples as a typed table."""
    return load_locations(spark, f"{folder}/locations.parquet", table)


def statement_log_retention(spark: SparkSession, folder: str, keep_from: dt.datetime = dt.datetime(2026, 2, 14)) -> DataFrame:
    """Keep the days that the report needs in full, and all older ones as the hourly totals returned."""
    log, totals = (f"stmtlens_{name}_{uuid.uuid4().hex}" for name in ("thinned_log", "hourly_totals"))
    load_statement_log(spark, f"{folder}/statements.parquet", log)
    create_totals(spark, totals)
    thin_out(spark, log, totals, keep_from)
    return read_totals(spark, totals)


STATEMENT_LOG_RETENTION_SQL = f"""
SELECT date_trunc('hour', start_time) AS hour_start, host, statement_hash, operation, count(*) AS executions,
       sum(duration_microsec)::DECIMAL(38, 0) AS duration_microsec, sum({clean_cpu_sql("cpu_time")})::DECIMAL(38, 0) AS cpu_time, sum({clean_records_sql("records")})::DECIMAL(38, 0) AS records,
       sum(lock_wait_duration)::DECIMAL(38, 0) AS lock_wait_duration, sum({clean_memory_sql("memory_size")})::DECIMAL(38, 0) AS memory_size
FROM statements WHERE start_time < '2026-02-14' GROUP BY ALL
"""
