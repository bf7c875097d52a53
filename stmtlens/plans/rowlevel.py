"""Row-level building blocks of the report, each exposed as its own query:
guards, labels, abbreviations, the two enrichment joins, location summaries,
and a data-quality profile of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtlens.functions.guards import clean_cpu, clean_memory, clean_records
from stmtlens.functions.text import abbreviate_sql, error_label as error_label_column, sql_prefix
from stmtlens.functions.timelabels import slice_label, time_label
from stmtlens.operators.enrich import location_peaks as peaks_of
from stmtlens.operators.enrich import location_summary as summary_of
from stmtlens.operators.enrich import with_locations, with_network_io
from stmtlens.operators.filters import select_statements
from stmtlens.plans.groupings import LOCATION_SUMMARY_SQL
from stmtlens.plans.shipped import (
    CLEAN_CPU_SQL,
    CLEAN_MEMORY_SQL,
    CLEAN_RECORDS_SQL,
    SHIPPED_SELECTION_SQL,
    STATEMENT_COLUMNS_SQL,
    error_label_sql,
    locations,
    network_counted_sql,
    network_io,
    shipped_spec,
    statements,
)
from stmtlens.sources.tables import STATEMENTS_SCHEMA
from stmtlens.spec import CPU_LIMIT, MEMORY_LIMIT, RECORDS_LIMIT, SQL_PREFIX_LENGTH


def guarded_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with its raw and guarded CPU, records and memory."""
    return statements(spark, folder).select(
        "network_message_id",
        "statement_execution_id",
        "cpu_time",
        "records",
        "memory_size",
        clean_cpu(F.col("cpu_time")).alias("cpu_clean"),
        clean_records(F.col("records")).alias("records_clean"),
        clean_memory(F.col("memory_size")).alias("memory_clean"),
    )


GUARDED_METRICS_SQL = f"""
SELECT network_message_id, statement_execution_id, cpu_time, records, memory_size,
       {CLEAN_CPU_SQL} AS cpu_clean, {CLEAN_RECORDS_SQL} AS records_clean, {CLEAN_MEMORY_SQL} AS memory_clean
FROM statements
"""


def error_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (error code, error text) pair with its report label."""
    pairs = statements(spark, folder).select("error_code", "error_text").distinct()
    return pairs.select("error_code", "error_text", error_label_column(F.col("error_code"), F.col("error_text")).alias("error"))


ERROR_LABEL_SQL = f"SELECT error_code, error_text, {error_label_sql()} AS error FROM (SELECT DISTINCT error_code, error_text FROM statements)"


def abbreviated_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct SQL text shortened the report's way, at 40 and 9999 characters."""
    texts = statements(spark, folder).select("statement_string").where(F.col("statement_string").isNotNull()).distinct()
    shown = F.ltrim(sql_prefix(F.col("statement_string")))
    return texts.select(
        "statement_string",
        abbreviate_sql(shown, 40).alias("sql_text"),
        abbreviate_sql(shown, -1).alias("sql_text_full"),
    )


_S = f"ltrim(substring(statement_string, 1, {SQL_PREFIX_LENGTH}), ' ')"
_ABBREVIATED = (
    f"CASE WHEN strpos(upper({_S}), 'FROM') <= 15 THEN {_S} ELSE "
    f"substring({_S}, 1, strpos({_S}, ' ')) || '...' || substring({_S}, strpos(upper({_S}), 'FROM') - 1) END"
)
ABBREVIATED_SQL_SQL = f"""
SELECT statement_string, substring({_ABBREVIATED}, 1, 40) AS sql_text, substring({_ABBREVIATED}, 1, 9999) AS sql_text_full
FROM (SELECT DISTINCT statement_string FROM statements WHERE statement_string IS NOT NULL)
"""


def time_bucket_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The report's time labels for each row with a start time."""
    ts = F.col("start_time")
    return statements(spark, folder).where(ts.isNotNull()).select(
        "network_message_id",
        "start_time",
        time_label(ts, "YYYY/MM/DD HH24:MI:SS").alias("second_label"),
        time_label(ts, "YYYY/MM/DD HH24").alias("hour_label"),
        time_label(ts, "YYYY/MM/DD (DY)").alias("day_label"),
        time_label(ts, "HH24").alias("hour_of_day"),
        slice_label(ts, 900).alias("slice_label"),
    )


TIME_BUCKET_LABELS_SQL = """
SELECT network_message_id, start_time,
       strftime(start_time, '%Y/%m/%d %H:%M:%S') AS second_label,
       strftime(start_time, '%Y/%m/%d %H') AS hour_label,
       strftime(start_time, '%Y/%m/%d') || ' (' || upper(strftime(start_time, '%a')) || ')' AS day_label,
       strftime(start_time, '%H') AS hour_of_day,
       strftime(TIMESTAMP '2014-01-01 00:00:00' + to_seconds(
         date_diff('second', TIMESTAMP '2014-01-01 00:00:00', start_time)
         - (date_diff('second', TIMESTAMP '2014-01-01 00:00:00', start_time) % 900)), '%Y/%m/%d %H:%M:%S') AS slice_label
FROM statements WHERE start_time IS NOT NULL
"""


def network_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Selected statements with server time, repeated once per matching network row."""
    selected = select_statements(statements(spark, folder), shipped_spec())
    joined = with_network_io(selected, network_io(spark, folder))
    return joined.select(
        "network_message_id", "statement_execution_id", "host", "port", "connection_id", "server_duration"
    )


NETWORK_ENRICHMENT_SQL = f"""
SELECT network_message_id, statement_execution_id, host, port, connection_id, server_duration
FROM ({network_counted_sql(SHIPPED_SELECTION_SQL)})
"""


def location_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Peak memory of each execution at each host and port, all ids included."""
    return peaks_of(locations(spark, folder))


LOCATION_PEAKS_SQL = """
SELECT statement_execution_id, execution_host, execution_port, max(memory_size) AS peak_memory
FROM locations GROUP BY ALL
"""


def location_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each execution's peaks as one ordered text, largest first."""
    return summary_of(locations(spark, folder))


def location_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Selected statements with their location summary; id 0 never matches."""
    selected = select_statements(statements(spark, folder), shipped_spec())
    joined = with_locations(selected, summary_of(locations(spark, folder)))
    return joined.select("network_message_id", "statement_execution_id", "location_statistics")


LOCATION_ENRICHMENT_SQL = f"""
WITH summary AS ({LOCATION_SUMMARY_SQL})
SELECT s.network_message_id, s.statement_execution_id, m.location_statistics
FROM ({SHIPPED_SELECTION_SQL}) s LEFT JOIN summary m ON m.statement_execution_id = s.statement_execution_id
"""


def statement_log_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: rows, repeated rows, missing hashes, zeroed metrics, overlong texts.

    Repeated rows are found by grouping on every column, with the two long
    text columns represented by their SHA-256 and length so the shuffle stays
    narrow.  Day totals are then summed from those groups.
    """
    log = statements(spark, folder)
    cols = [f.name for f in STATEMENTS_SCHEMA.fields]
    wide = {"statement_string", "parameters"}
    keys = [F.col(c) for c in cols if c not in wide]
    for c in sorted(wide):
        keys += [F.sha2(F.col(c), 256).alias(f"_{c}_sha"), F.length(c).alias(f"_{c}_len")]
    flags = [
        F.col("statement_hash").isNull().cast("int").alias("_null_hash"),
        (F.col("cpu_time").isNull() | (F.col("cpu_time") < 0) | (F.col("cpu_time") > CPU_LIMIT)).cast("int").alias("_cpu"),
        (F.col("records").isNull() | (F.col("records") < 0) | (F.col("records") > RECORDS_LIMIT)).cast("int").alias("_rec"),
        F.coalesce(F.col("memory_size") >= MEMORY_LIMIT, F.lit(False)).cast("int").alias("_mem"),
        F.coalesce(F.length("statement_string") > SQL_PREFIX_LENGTH, F.lit(False)).cast("int").alias("_long"),
    ]
    rows = log.select(F.to_date("start_time").alias("start_date"), *keys, *flags)
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    n = F.col("_copies")
    return copies.groupBy("start_date").agg(
        F.sum(n).alias("rows"),
        F.sum(n - 1).alias("repeated_rows"),
        F.sum(n * F.col("_null_hash")).alias("null_hash"),
        F.sum(n * F.col("_cpu")).alias("cpu_zeroed"),
        F.sum(n * F.col("_rec")).alias("records_zeroed"),
        F.sum(n * F.col("_mem")).alias("memory_zeroed"),
        F.sum(n * F.col("_long")).alias("long_texts"),
    )


STATEMENT_LOG_QUALITY_PROFILE_SQL = f"""
SELECT CAST(start_time AS DATE) AS start_date, count(*) AS rows,
       count(*) - count(DISTINCT row({STATEMENT_COLUMNS_SQL})) AS repeated_rows,
       count(*) FILTER (WHERE statement_hash IS NULL) AS null_hash,
       count(*) FILTER (WHERE cpu_time IS NULL OR cpu_time < 0 OR cpu_time > 1073741824000000) AS cpu_zeroed,
       count(*) FILTER (WHERE records IS NULL OR records < 0 OR records > 100000000000) AS records_zeroed,
       count(*) FILTER (WHERE memory_size >= 1073741824000000) AS memory_zeroed,
       count(*) FILTER (WHERE length(statement_string) > 5000) AS long_texts
FROM statements GROUP BY CAST(start_time AS DATE)
"""
