"""Declared schemas and readers for the statement log and its side tables.

Readers accept a path, a catalog table name or a DataFrame and return exactly
the declared columns with the declared types.  A column that is missing, or
whose type cannot be converted safely, raises :class:`SchemaError`; values that
do not convert fail the job (Spark's ANSI casts) rather than turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATEMENTS_SCHEMA = T.StructType(
    [
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("host", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("connection_id", T.LongType()),
        T.StructField("statement_hash", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("app_user", T.StringType()),
        T.StructField("db_user", T.StringType()),
        T.StructField("application_source", T.StringType()),
        T.StructField("error_code", T.IntegerType()),
        T.StructField("error_text", T.StringType()),
        T.StructField("parameters", T.StringType()),
        T.StructField("duration_microsec", T.LongType()),
        T.StructField("cpu_time", T.LongType()),
        T.StructField("lock_wait_duration", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("memory_size", T.LongType()),
        T.StructField("statement_string", T.StringType()),
        T.StructField("statement_execution_id", T.LongType()),
        T.StructField("network_message_id", T.LongType()),
    ]
)

# What a loaded log holds besides, for windows to skip data by: the date names the
# partition, and the microseconds since 1970 have statistics in each row group,
# which Spark doesn't use for zone-less timestamps.
SKIPPING_COLUMNS = ("start_date", "start_micros")

NETWORK_IO_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("connection_id", T.LongType()),
        T.StructField("server_duration", T.LongType()),
    ]
)

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("statement_execution_id", T.LongType()),
        T.StructField("execution_host", T.StringType()),
        T.StructField("execution_port", T.IntegerType()),
        T.StructField("memory_size", T.LongType()),
    ]
)

REPORT_SPECS_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("spec_name", T.StringType()),
        T.StructField("begin_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("conn_id", T.LongType()),
        T.StructField("statement_hash", T.StringType()),
        T.StructField("app_user", T.StringType()),
        T.StructField("db_user", T.StringType()),
        T.StructField("sql_pattern", T.StringType()),
        T.StructField("app_source", T.StringType()),
        T.StructField("error_code", T.IntegerType()),
        T.StructField("error_text", T.StringType()),
        T.StructField("only_errors", T.StringType()),
        T.StructField("sql_text_output_length", T.IntegerType()),
        T.StructField("min_mem_gb", T.DoubleType()),
        T.StructField("max_mem_gb", T.DoubleType()),
        T.StructField("min_duration_s", T.DoubleType()),
        T.StructField("min_sql_text_length", T.DoubleType()),
        T.StructField("operations", T.StringType()),
        T.StructField("aggregate_by", T.StringType()),
        T.StructField("time_aggregate_by", T.StringType()),
        T.StructField("order_by", T.StringType()),
        T.StructField("result_rows", T.IntegerType()),
    ]
)

REPORT_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("spec_id", T.LongType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
    ]
)


class SchemaError(ValueError):
    """Raised when an input lacks a declared column or has an unusable type."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _castable(source: T.DataType, target: T.DataType) -> bool:
    if source == target or isinstance(source, T.NullType):
        return True
    if isinstance(source, T.StringType):
        return True  # checked value by value by the ANSI cast
    if isinstance(target, _INTEGRAL) and isinstance(source, _INTEGRAL):
        return _WIDTH[type(source)] <= _WIDTH[type(target)]
    if isinstance(target, T.DoubleType):
        return isinstance(source, (*_INTEGRAL, T.FloatType, T.DecimalType))
    if isinstance(target, T.TimestampNTZType):
        return isinstance(source, (T.TimestampType, T.DateType))
    return False


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, cast to the declared types.

    Raises :class:`SchemaError` for a missing column or a type that does not
    convert without loss.  A text column converts only if every value parses.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        found = present.get(field.name.lower())
        if found is None:
            raise SchemaError(f"missing column {field.name!r}")
        if not _castable(found.dataType, field.dataType):
            raise SchemaError(
                f"column {field.name!r} is {found.dataType.simpleString()}, "
                f"which does not convert to {field.dataType.simpleString()}"
            )
        col = df[found.name]
        if found.dataType != field.dataType:
            col = col.cast(field.dataType)
        columns.append(col.alias(field.name))
    return df.select(*columns)


def _load(spark: SparkSession, source, fmt: str) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if fmt == "table":
        return spark.table(source)
    return spark.read.format(fmt).load(source)


def read_statements(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """The statement log (one row per logged execution) with its 20 columns.

    A loaded log keeps the columns that let time windows skip data.
    """
    raw = _load(spark, source, fmt)
    typed = conform(raw, STATEMENTS_SCHEMA)
    kept = [c for c in SKIPPING_COLUMNS if c in raw.columns]
    return conform(raw, T.StructType([*typed.schema.fields, *(raw.schema[c] for c in kept)])) if kept else typed


def read_network_io(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """Server-side network time per client message."""
    return conform(_load(spark, source, fmt), NETWORK_IO_SCHEMA)


def read_locations(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """Memory samples per execution, host and port."""
    return conform(_load(spark, source, fmt), LOCATIONS_SCHEMA)


def read_report_specs(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """Saved report settings, one row per setting set."""
    return conform(_load(spark, source, fmt), REPORT_SPECS_SCHEMA)


def read_report_runs(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """Scheduled report runs: which settings ran at which server time."""
    return conform(_load(spark, source, fmt), REPORT_RUNS_SCHEMA)
