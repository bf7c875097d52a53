"""Loading raw log files into typed catalog tables.

Each load reads the raw rows, conforms them to the declared schema and saves a
catalog table.  A rerun replaces the table instead of appending to it, so the
load can be retried after any failure.  The statement log is partitioned by the
calendar date of its start time, which lets date-bounded reports skip whole
partitions.

Every save writes a new folder under the warehouse and points the table at
it; the folder of an earlier load is never written into or removed, so a
reader of the old table is not disturbed and nothing is deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtlens.functions.timelabels import micros
from stmtlens.sources.tables import (
    LOCATIONS_SCHEMA,
    NETWORK_IO_SCHEMA,
    STATEMENTS_SCHEMA,
    conform,
)


def with_start_date(statements: DataFrame) -> DataFrame:
    """Add ``start_date``, the calendar date of the zone-less start time."""
    return statements.withColumn("start_date", F.to_date(F.col("start_time")))


def with_skipping_columns(statements: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``start_micros``, by which time windows skip partitions and row groups."""
    return with_start_date(statements).withColumn("start_micros", micros(F.col("start_time")))


def save_table(
    df: DataFrame,
    table: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Save ``df`` as ``table`` in a fresh folder, replacing the table's last version."""
    spark = df.sparkSession
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    location = f"{root}/{table}/v-{uuid.uuid4().hex}"
    writer = df.write.format(fmt).mode("overwrite").option("path", location)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return spark.table(table)


_save = save_table


def load_statement_log(spark: SparkSession, source: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Load raw statement-log files into ``table``, partitioned by ``start_date``.

    Every input row is kept (a repeated row is a second execution), late and
    out-of-order rows included, with text byte for byte.  No shuffle: each task
    writes its own input split, sorted locally by time, and the log arrives
    roughly in time order, so a task touches few date partitions and each row
    group of a file covers a short time.  A day with a third of all rows is
    still spread over many tasks.
    """
    raw = spark.read.format(fmt).load(source)
    typed = with_skipping_columns(conform(raw, STATEMENTS_SCHEMA)).sortWithinPartitions("start_date", "start_micros")
    return _save(typed, table, ["start_date"])


def load_network_io(spark: SparkSession, source: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Load raw network timing rows into ``table``; repeated rows are kept."""
    raw = spark.read.format(fmt).load(source)
    return _save(conform(raw, NETWORK_IO_SCHEMA), table)


def load_locations(spark: SparkSession, source: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Load raw per-location memory samples into ``table``."""
    raw = spark.read.format(fmt).load(source)
    return _save(conform(raw, LOCATIONS_SCHEMA), table)
