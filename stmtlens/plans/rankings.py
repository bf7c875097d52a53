"""Ranked reports: top N by each ranking key, and numbering of every group.

Ranks follow the report: descending by the key on unrounded values, NULL keys
last, ties by the kept dimensions in report order.  Top N uses a bounded
top-k; numbering without a limit stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stmtlens.plans.groupings import ELAPSED_SQL, SHIPPED_COUNTED_SQL, SQL_LEN_SQL
from stmtlens.plans.report import statement_report
from stmtlens.plans.shipped import (
    CLEAN_CPU_SQL,
    CLEAN_MEMORY_SQL,
    NOT_NULL_SQL,
    SHIPPED_SELECTION_SQL,
    SHIPPED_WINDOW_SQL,
    cut2_sql,
    error_label_sql,
    network_counted_sql,
    network_io,
    shipped_spec,
    statements,
)
from stmtlens.spec import ReportSpec


def _ranked(spark: SparkSession, folder: str, spec: ReportSpec, columns: list[str], with_network: bool = True) -> DataFrame:
    report = statement_report(
        statements(spark, folder), network_io(spark, folder) if with_network else None, None, spec
    )
    return report.select("row_num", *columns)


def _top_sql(select: str, group_by: str, order: str, limit: int | None, counted: str = SHIPPED_COUNTED_SQL) -> str:
    where = f" WHERE row_num <= {limit}" if limit is not None else ""
    return (
        f"SELECT * FROM (SELECT row_number() OVER (ORDER BY {order}) AS row_num, {select}"
        f" FROM ({counted}) GROUP BY {group_by}){where}"
    )


def top_by_time(spark: SparkSession, folder: str, result_rows: int = 24) -> DataFrame:
    """The latest hours first: hourly totals ranked by the label, top 24."""
    spec = shipped_spec(aggregate_by="TIME", time_aggregate_by="HOUR", order_by="TIME", result_rows=result_rows)
    return _ranked(spark, folder, spec, ["start_time", "executions", "elapsed_ms"])


TOP_BY_TIME_SQL = _top_sql(
    f"strftime(start_time, '%Y/%m/%d %H') AS start_time, count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms",
    "strftime(start_time, '%Y/%m/%d %H')", "strftime(start_time, '%Y/%m/%d %H') DESC NULLS LAST", 24,
)


def top_by_duration(spark: SparkSession, folder: str, result_rows: int = 10) -> DataFrame:
    """The host and statement pairs with the most total elapsed time."""
    spec = shipped_spec(aggregate_by="HOST,HASH", order_by="DURATION", result_rows=result_rows)
    return _ranked(spark, folder, spec, ["host", "statement_hash", "executions", "elapsed_ms"])


TOP_BY_DURATION_SQL = _top_sql(
    f"host, statement_hash, count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms",
    "host, statement_hash",
    "sum(duration_microsec) DESC NULLS LAST, host ASC NULLS LAST, statement_hash ASC NULLS LAST", 10,
)


def top_by_memory(spark: SparkSession, folder: str, result_rows: int = 20) -> DataFrame:
    """The statement hashes with the most total guarded memory."""
    spec = shipped_spec(aggregate_by="HASH", order_by="MEMORY", result_rows=result_rows)
    return _ranked(spark, folder, spec, ["statement_hash", "executions", "mem_used_gb"])


TOP_BY_MEMORY_SQL = _top_sql(
    f"statement_hash, count(*) AS executions, {cut2_sql(f'sum({CLEAN_MEMORY_SQL})', '1073741824')} AS mem_used_gb",
    "statement_hash", f"sum({CLEAN_MEMORY_SQL}) DESC NULLS LAST, statement_hash ASC NULLS LAST", 20,
)


def top_by_cpu(spark: SparkSession, folder: str, result_rows: int = 25) -> DataFrame:
    """The statement hashes with the most total guarded CPU time."""
    spec = shipped_spec(aggregate_by="HASH", order_by="CPU", result_rows=result_rows)
    return _ranked(spark, folder, spec, ["statement_hash", "executions", "cpu_ms"])


TOP_BY_CPU_SQL = _top_sql(
    f"statement_hash, count(*) AS executions, {cut2_sql(f'sum({CLEAN_CPU_SQL})', '1000')} AS cpu_ms",
    "statement_hash", f"sum({CLEAN_CPU_SQL}) DESC NULLS LAST, statement_hash ASC NULLS LAST", 25,
)


def top_by_executions(spark: SparkSession, folder: str, result_rows: int = 50) -> DataFrame:
    """The most executed statement hashes, network repeats counted."""
    spec = shipped_spec(aggregate_by="HASH", order_by="EXECUTIONS", result_rows=result_rows)
    return _ranked(spark, folder, spec, ["statement_hash", "executions"])


TOP_BY_EXECUTIONS_SQL = _top_sql(
    "statement_hash, count(*) AS executions",
    "statement_hash", "count(*) DESC NULLS LAST, statement_hash ASC NULLS LAST", 50,
)


def top_by_length(spark: SparkSession, folder: str, result_rows: int = 15) -> DataFrame:
    """The statement hashes with the longest average SQL text."""
    spec = shipped_spec(aggregate_by="HASH", order_by="LENGTH", result_rows=result_rows)
    return _ranked(spark, folder, spec, ["statement_hash", "executions", "sql_len"])


TOP_BY_LENGTH_SQL = _top_sql(
    f"statement_hash, count(*) AS executions, {SQL_LEN_SQL} AS sql_len",
    "statement_hash", "avg(length(statement_string)) DESC NULLS LAST, statement_hash ASC NULLS LAST", 15,
)


def top_statements_two_days(spark: SparkSession, folder: str, result_rows: int = 10) -> DataFrame:
    """The ten statements with the most total time in the last two days, log alone."""
    spec = shipped_spec(aggregate_by="HASH", order_by="DURATION", result_rows=result_rows)
    return _ranked(spark, folder, spec, ["statement_hash", "executions", "elapsed_ms"], with_network=False)


TOP_STATEMENTS_TWO_DAYS_SQL = _top_sql(
    f"statement_hash, count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms",
    "statement_hash", "sum(duration_microsec) DESC NULLS LAST, statement_hash ASC NULLS LAST", 10,
    counted=SHIPPED_SELECTION_SQL,
)


def error_hotspots(spark: SparkSession, folder: str, result_rows: int = 20) -> DataFrame:
    """The most frequent failing statements, by hash and error label."""
    spec = shipped_spec(aggregate_by="HASH,ERROR", order_by="EXECUTIONS", only_errors=True, result_rows=result_rows)
    return _ranked(spark, folder, spec, ["statement_hash", "error", "executions"])


ERROR_HOTSPOTS_SQL = _top_sql(
    "statement_hash, error, count(*) AS executions",
    "statement_hash, error",
    "count(*) DESC NULLS LAST, statement_hash ASC NULLS LAST, error ASC NULLS LAST", 20,
    counted=f"SELECT *, {error_label_sql()} AS error FROM ("
    + network_counted_sql(SHIPPED_SELECTION_SQL + " AND error_code <> 0") + ")",
)


def host_memory_hotspots(spark: SparkSession, folder: str, result_rows: int = 20) -> DataFrame:
    """The host and statement pairs using the most guarded memory."""
    spec = shipped_spec(aggregate_by="HOST,HASH", order_by="MEMORY", result_rows=result_rows)
    return _ranked(spark, folder, spec, ["host", "statement_hash", "mem_used_gb", "mem_per_exec_gb"])


HOST_MEMORY_HOTSPOTS_SQL = _top_sql(
    f"host, statement_hash, {cut2_sql(f'sum({CLEAN_MEMORY_SQL})', '1073741824')} AS mem_used_gb,"
    f" {cut2_sql(f'sum({CLEAN_MEMORY_SQL})', 'count(*) * 1073741824')} AS mem_per_exec_gb",
    "host, statement_hash",
    f"sum({CLEAN_MEMORY_SQL}) DESC NULLS LAST, host ASC NULLS LAST, statement_hash ASC NULLS LAST", 20,
)


def slow_statement_search(
    spark: SparkSession, folder: str, sql_pattern: str = "%ledger%", min_duration_s: float = 0.5
) -> DataFrame:
    """Statements matching a text search that ran at least half a second, all ranked."""
    spec = shipped_spec(
        aggregate_by="HASH", order_by="DURATION", sql_pattern=sql_pattern, min_duration_s=min_duration_s, row_num=True
    )
    return _ranked(spark, folder, spec, ["statement_hash", "executions", "elapsed_ms", "ela_per_exec_ms"])


SLOW_STATEMENT_SEARCH_SQL = _top_sql(
    f"statement_hash, count(*) AS executions, {ELAPSED_SQL} AS elapsed_ms,"
    f" {cut2_sql('sum(duration_microsec)', 'count(*) * 1000')} AS ela_per_exec_ms",
    "statement_hash", "sum(duration_microsec) DESC NULLS LAST, statement_hash ASC NULLS LAST", None,
    counted=network_counted_sql(
        SHIPPED_SELECTION_SQL
        + " AND duration_microsec >= 500000 AND upper(substring(statement_string, 1, 5000)) LIKE '%LEDGER%'"
    ),
)


def rank_all_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every hash group numbered in the default order, longest average text first."""
    spec = shipped_spec(aggregate_by="HASH", order_by="LENGTH", row_num=True)
    return _ranked(spark, folder, spec, ["statement_hash", "sql_len"])


RANK_ALL_GROUPS_SQL = _top_sql(
    f"statement_hash, {SQL_LEN_SQL} AS sql_len",
    "statement_hash", "avg(length(statement_string)) DESC NULLS LAST, statement_hash ASC NULLS LAST", None,
)


def connection_drilldown(spark: SparkSession, folder: str, conn_id: int = 200001, result_rows: int = 100) -> DataFrame:
    """All activity of one connection, every dimension kept, top 100 by elapsed time."""
    spec = shipped_spec(conn_id=conn_id, order_by="DURATION", result_rows=result_rows)
    return statement_report(statements(spark, folder), network_io(spark, folder), None, spec)


def approx_top_hashes_by_duration(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` hashes with the most total elapsed time over the whole log.

    One pass with map-side partial sums per hash; the estimate is exact, which
    is within any error bound.  Every row counts, repeated rows included;
    NULL hashes are ignored.
    """
    log = statements(spark, folder).where(F.col("statement_hash").isNotNull())
    totals = log.groupBy("statement_hash").agg(F.sum("duration_microsec").alias("_total"))
    top = totals.orderBy(F.col("_total").desc(), F.col("statement_hash")).limit(k)
    order = [F.col("_total").desc(), F.col("statement_hash")]
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "statement_hash", (F.col("_total") / 1000).cast("double").alias("est_elapsed_ms"))


def memory_floor_by_hash(spark: SparkSession, folder: str, min_mem_gb: float = 1.0) -> DataFrame:
    """Hashes of executions that used at least ``min_mem_gb`` GiB (raw value),
    ranked by their total guarded memory, every group numbered."""
    spec = shipped_spec(aggregate_by="HASH", order_by="MEMORY", min_mem_gb=min_mem_gb, row_num=True)
    return _ranked(spark, folder, spec, ["statement_hash", "executions", "mem_used_gb", "mem_per_exec_gb"])


MEMORY_FLOOR_BY_HASH_SQL = _top_sql(
    f"statement_hash, count(*) AS executions, {cut2_sql(f'sum({CLEAN_MEMORY_SQL})', '1073741824')} AS mem_used_gb,"
    f" {cut2_sql(f'sum({CLEAN_MEMORY_SQL})', 'count(*) * 1073741824')} AS mem_per_exec_gb",
    "statement_hash", f"sum({CLEAN_MEMORY_SQL}) DESC NULLS LAST, statement_hash ASC NULLS LAST", None,
    counted=network_counted_sql(SHIPPED_SELECTION_SQL + " AND memory_size >= 1073741824"),
)


def select_steps_top_cpu(spark: SparkSession, folder: str, result_rows: int = 15) -> DataFrame:
    """The statement hashes whose SELECT steps used the most guarded CPU.

    The operations setting 'SELECT' keeps the operations that occur in that
    text, so only SELECT steps count here, not the TOTAL steps.
    """
    spec = shipped_spec(aggregate_by="HASH", order_by="CPU", operations="SELECT", result_rows=result_rows)
    return _ranked(spark, folder, spec, ["statement_hash", "operation", "executions", "cpu_ms"])


SELECT_STEPS_TOP_CPU_SQL = _top_sql(
    f"statement_hash, 'SELECT' AS operation, count(*) AS executions,"
    f" {cut2_sql(f'sum({CLEAN_CPU_SQL})', '1000')} AS cpu_ms",
    "statement_hash", f"sum({CLEAN_CPU_SQL}) DESC NULLS LAST, statement_hash ASC NULLS LAST", 15,
    counted=network_counted_sql(
        f"SELECT * FROM statements WHERE {SHIPPED_WINDOW_SQL} AND length(operation) > 0"
        f" AND strpos('SELECT', operation) > 0 AND {NOT_NULL_SQL}"
    ),
)
