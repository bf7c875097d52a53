"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal

from stmtlens.sources.tables import LOCATIONS_SCHEMA, NETWORK_IO_SCHEMA, STATEMENTS_SCHEMA

# A made-up statement row for the tests; each test overrides what it checks.
STATEMENT_DEFAULTS = dict(
    start_time=dt.datetime(2026, 2, 14, 10, 0, 0),
    host="host0",
    port=30003,
    connection_id=7,
    statement_hash="h1",
    operation="EXECUTE",
    app_user="u",
    db_user="DB",
    application_source="app",
    error_code=0,
    error_text="",
    parameters="",
    duration_microsec=1000000,
    cpu_time=500000,
    lock_wait_duration=0,
    records=10,
    memory_size=1073741824,
    statement_string="SELECT col_a, col_b FROM t",
    statement_execution_id=1,
    network_message_id=1,
)


def statements_df(spark, rows: list[dict]):
    """A statements frame from partial rows; missing columns take the defaults."""
    full = [tuple({**STATEMENT_DEFAULTS, **r}[f.name] for f in STATEMENTS_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, STATEMENTS_SCHEMA)


def network_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, NETWORK_IO_SCHEMA)


def locations_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, LOCATIONS_SCHEMA)


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01"))) if value.as_tuple().exponent < 0 else str(int(value))
    if isinstance(value, float):
        return repr(round(value, 6))
    if isinstance(value, dt.datetime):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def as_multiset(rows) -> list[tuple]:
    """Rows as sorted, normalized tuples, so row order does not matter."""
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=_key)
