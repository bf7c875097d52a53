"""Saved settings: validation, window resolution and the one-job batch."""

from __future__ import annotations

import datetime as dt

import pytest


def test_sums_for_many_reports_are_exact(spark):
    from stmtlens.operators.aggregate import ID_SUMS_SQL

    # made-up durations at the ends of the range: their sum fits no bigint
    values = [2**63 - 1, 2**63 - 1, -(2**63), -1, 2**32, None, 7, 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "duration_microsec long")
    assert int(df.selectExpr(ID_SUMS_SQL["sum_duration"]).first()[0]) == sum(v for v in values if v is not None)
