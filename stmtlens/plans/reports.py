"""The shipped report: typed, formatted, and written as a CSV table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stmtlens.operators.format import format_report
from stmtlens.plans.report import statement_report
from stmtlens.plans.shipped import locations, network_io, shipped_spec, statements
from stmtlens.sources.sink import write_report
from stmtlens.sources.tables import read_statements

REPORT_TABLE = "stmtlens_expensive_statement_report"


def report_default_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The shipped report as a typed table: 23 columns plus ``row_num``."""
    spec = shipped_spec(row_num=True)
    return statement_report(statements(spark, folder), network_io(spark, folder), locations(spark, folder), spec)


def report_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """The shipped report as text: ordered columns, cut decimals, padded numbers."""
    return format_report(report_default_typed(spark, folder))


def expensive_statement_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shipped run end to end: the formatted report in rank order.

    The numbered report is already range-partitioned in rank order, so a sort
    inside each partition puts every row in place without another shuffle.
    """
    return report_formatting(spark, folder).sortWithinPartitions("row_num")


def report_csv_export(spark: SparkSession, folder: str, table: str = REPORT_TABLE) -> DataFrame:
    """Write the formatted report as a CSV table with a header, replacing the last one."""
    report = expensive_statement_report(spark, folder)
    return write_report(report, table)


def report_csv_roundtrip(spark: SparkSession, folder: str, table: str = f"{REPORT_TABLE}_all_logs") -> DataFrame:
    """The shipped report over the server's and the consoles' logs, as read back from its CSV table."""
    logs = statements(spark, folder).unionByName(read_statements(spark, f"{folder}/console_statements.parquet"))
    report = statement_report(logs, network_io(spark, folder), locations(spark, folder), shipped_spec())
    return write_report(format_report(report), table)
