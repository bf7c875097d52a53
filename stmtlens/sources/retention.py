"""Thinning out the loaded statement log: recent days in full, older ones as hourly totals.

The totals are kept in a table of their own, to which rows are only ever added. Each run writes
its totals under the version of the log that they were made from, and only then points the log
at a new version without the older rows. A run that failed in between is simply run again: of
the totals made from one version only the latest count, so no execution counts twice.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtlens.functions.guards import clean_cpu, clean_memory, clean_records
from stmtlens.sources.loads import save_table

HOUR_KEYS = ("hour_start", "host", "statement_hash", "operation")
SUMS = ("duration_microsec", "cpu_time", "records", "lock_wait_duration", "memory_size")
TOTALS_SCHEMA = (
    "hour_start timestamp_ntz, host string, statement_hash string, operation string, executions bigint, "
    + ", ".join(f"{name} decimal(38,0)" for name in SUMS)
    + ", run bigint, log_version string"
)


def hourly_totals(statements: DataFrame) -> DataFrame:
    """Executions and summed cost per clock hour, host, hash and operation; garbage values count 0."""
    cleaned = {"cpu_time": clean_cpu, "records": clean_records, "memory_size": clean_memory}
    sums = [F.sum(cleaned.get(name, lambda c: c)(F.col(name)).cast("decimal(38,0)")).alias(name) for name in SUMS]
    hour = F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("hour_start")
    return statements.groupBy(hour, *HOUR_KEYS[1:]).agg(F.count("*").alias("executions"), *sums)


def create_totals(spark: SparkSession, table: str) -> None:
    """Create an empty ``table`` for hourly totals, in place of any table of that name."""
    save_table(spark.createDataFrame([], TOTALS_SCHEMA), table, ["log_version"])


def _location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return described.where("col_name = 'Location'").first()["data_type"]


def _replace(rows: DataFrame, log: str) -> None:
    """Point the table ``log`` at a new version with these rows.

    The rows are written in full first, so that a failed write leaves the table as it was.
    """
    spark = rows.sparkSession
    location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{log}/v-{uuid.uuid4().hex}"
    rows.write.partitionBy("start_date").parquet(location)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in spark.table(log).schema)
    spark.sql(f"DROP TABLE {log}")
    spark.sql(f"CREATE TABLE {log} ({columns}) USING parquet PARTITIONED BY (start_date) LOCATION '{location}'")
    spark.sql(f"MSCK REPAIR TABLE {log}")


def thin_out(spark: SparkSession, log: str, totals: str, keep_from: dt.datetime) -> None:
    """Replace the rows of the table ``log`` that start before ``keep_from`` by hourly totals in ``totals``.

    Later rows, and those without a start time, stay as they are. Rows that arrive late, for
    hours already thinned out, are added to the log as usual and join the totals in the next
    run. One run at a time should work on a log, and nothing should be added to it meanwhile.
    The log is a table as :func:`~stmtlens.sources.loads.load_statement_log` makes it; the files of
    its last version are left in place.
    """
    version = _location(spark, log)
    rows = spark.read.schema(spark.table(log).schema).parquet(version)
    old = (F.col("start_time") < F.lit(keep_from).cast("timestamp_ntz")) & (F.col("start_date") <= F.lit(keep_from.date()))
    older = rows.where(old)
    if older.isEmpty():
        return
    made = hourly_totals(older).withColumns({"run": F.lit(time.time_ns()), "log_version": F.lit(version.rsplit("/", 1)[-1])})
    made.select(*spark.table(totals).columns).write.insertInto(totals)
    _replace(rows.where(~F.coalesce(old, F.lit(False))).sortWithinPartitions("start_date", "start_micros"), log)


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The hourly totals, one row per hour, host, hash and operation."""
    rows = spark.table(table)
    latest = rows.groupBy("log_version").agg(F.max("run").alias("run"))
    return rows.join(latest, ["log_version", "run"], "left_semi").groupBy(*HOUR_KEYS).agg(F.sum("executions").alias("executions"), *[F.sum(name).cast("decimal(38,0)").alias(name) for name in SUMS])
