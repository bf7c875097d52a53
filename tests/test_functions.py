"""Column functions and the settings grammar, on made-up values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stmtlens.functions import abbreviate_sql, cut2, error_label, slice_label, time_label
from stmtlens.functions.settings import literal_time, resolve_bounds
from stmtlens.spec import ReportSpec, SpecError, resolve_window, time_pattern


def one(spark, column, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(column.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("SELECT abcdef FROM t", "SELECT abcdef FROM t"),
        ("SELECT abcdefg FROM t", "SELECT ... FROM t"),
        ("SELECT a, valid_from FROM t", "SELECT ..._from FROM t"),
        ("CALL p(?)", "CALL p(?)"),
        ("xxxxxxxxxxxxxxxxFROMt", "...xFROMt"),
    ],
)
def test_abbreviation(spark, text, expected):
    assert one(spark, abbreviate_sql(F.col("x"), -1), value=text) == expected


def test_abbreviation_cuts_to_length(spark):
    assert one(spark, abbreviate_sql(F.col("x"), 10), value="SELECT a FROM t") == "SELECT a F"


@pytest.mark.parametrize(
    "num, den, expected",
    [(29, 100, "0.29"), (9999999, 10000000, "0.99"), (-29, 100, "-0.29"), (-1, 3, "-0.33"), (2, 3, "0.66")],
)
def test_cut2_truncates_toward_zero(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "a long, b long")
    assert df.select(cut2(F.col("a"), F.col("b")).alias("v")).first()["v"] == Decimal(expected)


def test_error_label(spark):
    df = spark.createDataFrame([(133, "deadlock  found"), (0, ""), (5, None), (None, "x"), (7, " ")], "c int, t string")
    got = [r["e"] for r in df.select(error_label(F.col("c"), F.col("t")).alias("e")).collect()]
    assert got == ["133 (deadlock  found)", "0", None, None, "7 ( )"]


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("YYYY/MM/DD HH24:MI:SS", "2026/02/16 13:04:05"),
        ("YYYY/MM/DD HH24", "2026/02/16 13"),
        ("YYYY/MM/DD (DY)", "2026/02/16 (MON)"),
        ("HH24", "13"),
        ("YYYY/MM", "2026/02"),
        ("DY-MI", "MON-04"),
    ],
)
def test_time_labels(spark, pattern, expected):
    ts = dt.datetime(2026, 2, 16, 13, 4, 5, 700000)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    assert df.select(time_label(F.col("t"), pattern).alias("v")).first()["v"] == expected
    # the same pattern held in a column gives the same label
    col_label = df.select(time_label(F.col("t"), F.lit(pattern)).alias("v")).first()["v"]
    assert col_label == expected


def test_time_slices_count_from_2014(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 10, 0),)], "t timestamp_ntz")
    assert df.select(slice_label(F.col("t"), 420).alias("v")).first()["v"] == "2024/01/01 00:10:00"
    df = spark.createDataFrame([(dt.datetime(2026, 2, 14, 10, 14, 59, 999999),)], "t timestamp_ntz")
    assert df.select(slice_label(F.col("t"), 900).alias("v")).first()["v"] == "2026/02/14 10:00:00"


def test_unknown_time_token_is_rejected():
    with pytest.raises(SpecError):
        time_pattern("YYYY-WW")
    assert time_pattern("TS900") is None
    assert time_pattern("DAY") == "YYYY/MM/DD (DY)"


NOW = dt.datetime(2024, 1, 15, 2, 0, 0)


@pytest.mark.parametrize(
    "begin, end, expected",
    [
        ("C-M90", "C", (dt.datetime(2024, 1, 15, 0, 30), NOW)),
        ("E-W1", "2024/01/15 00:00:00", (dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 15))),
        ("2024/01/15 00:00:00", "B+H2", (dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15, 2))),
        ("MIN", "MAX", (dt.datetime(1000, 1, 1), dt.datetime(9999, 12, 31))),
    ],
)
def test_window_resolution(spark, begin, end, expected):
    assert resolve_window(begin, end, NOW) == expected
    df = spark.createDataFrame([(begin, end, NOW)], "b string, e string, now timestamp_ntz")
    b, e = resolve_bounds(F.col("b"), F.col("e"), F.col("now"))
    row = df.select(b.alias("b"), e.alias("e")).first()
    assert (row["b"], row["e"]) == expected


@pytest.mark.parametrize(
    "begin, end",
    [("E-H1", "C"), ("2026/02/30 00:00:00", "MAX"), ("c", "C"), (" C", "C"), ("C-X1", "C"), ("MIN", "B+D1")],
)
def test_invalid_windows_agree(spark, begin, end):
    with pytest.raises(SpecError):
        resolve_window(begin, end, NOW)
    df = spark.createDataFrame([(begin, end, NOW)], "b string, e string, now timestamp_ntz")
    b, e = resolve_bounds(F.col("b"), F.col("e"), F.col("now"))
    row = df.select(b.alias("b"), e.alias("e")).first()
    assert row["b"] is None or row["e"] is None


def test_literal_time_rejects_impossible_dates(spark):
    df = spark.createDataFrame([("2026/02/30 00:00:00",), ("2026/02/28 23:59:59",), ("2026/2/28 00:00:00",)], "x string")
    got = [r["t"] for r in df.select(literal_time(F.col("x")).alias("t")).collect()]
    assert got == [None, dt.datetime(2026, 2, 28, 23, 59, 59), None]


def test_spec_rejects_bad_settings():
    for bad in [dict(order_by="COST"), dict(aggregate_by="HASH,TABLE"), dict(aggregate_by="hash"), dict(timezone="CET")]:
        with pytest.raises(SpecError):
            ReportSpec(now=NOW, **bad)
    assert ReportSpec(now=NOW).window() == (dt.datetime(2024, 1, 13), dt.datetime(2024, 1, 15))
