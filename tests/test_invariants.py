"""Laws the report must keep, checked on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import as_multiset
from stmtlens import ReportSpec, statement_report
from stmtlens.operators.rank import number_rows
from stmtlens.plans import shipped
from stmtlens.plans.rankings import rank_all_groups, top_by_length


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return shipped.statements(spark, sf001), shipped.network_io(spark, sf001), shipped.locations(spark, sf001)


@pytest.mark.parametrize("aggregate_by", ["NONE", "", "HASH", "HOST,APP_USER", "TIME,OPERATION", "ERROR,BINDS"])
def test_total_executions_do_not_depend_on_grouping(tables, aggregate_by):
    st, net, loc = tables
    spec = shipped.shipped_spec(aggregate_by=aggregate_by)
    total = statement_report(st, net, loc, spec).agg(F.sum("executions")).first()[0]
    base = statement_report(st, net, None, shipped.shipped_spec(aggregate_by="")).first()["executions"]
    assert total == base


def test_top_n_is_a_prefix_of_the_full_ranking(spark, sf001):
    full = {r["row_num"]: r["statement_hash"] for r in rank_all_groups(spark, sf001).collect()}
    top = top_by_length(spark, sf001).collect()
    assert [r["statement_hash"] for r in top] == [full[i] for i in range(1, len(top) + 1)]


def test_repartitioning_changes_nothing(tables):
    st, net, loc = tables
    spec = shipped.shipped_spec(aggregate_by="HASH,ERROR")
    a = statement_report(st, net, loc, spec).collect()
    b = statement_report(st.repartition(13), net.repartition(5), loc.repartition(3), spec).collect()
    assert as_multiset(a) == as_multiset(b)


def test_equivalent_windows_agree(tables):
    st, net, _ = tables
    a = statement_report(st, net, None, ReportSpec(now=shipped.SHIPPED_NOW, aggregate_by="HASH")).collect()
    b = statement_report(
        st, net, None, ReportSpec(begin_time="E-D2", end_time="2026/02/16 00:00:00", aggregate_by="HASH")
    ).collect()
    c = statement_report(
        st, net, None, ReportSpec(begin_time="2026/02/14 00:00:00", end_time="B+H48", aggregate_by="HASH")
    ).collect()
    assert as_multiset(a) == as_multiset(b) == as_multiset(c)


def test_distributed_numbering_equals_a_window_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id").alias("tie"), (F.col("id") % 3).alias("p"))
    order = [F.col("k").desc(), F.col("tie").asc()]
    got = number_rows(df.repartition(7), order, partition_by=["p"]).select("p", "k", "tie", "row_num")
    want = df.select("p", "k", "tie", F.row_number().over(Window.partitionBy("p").orderBy(*order)).alias("row_num"))
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_row_limits_cut_alike_by_top_k_and_by_numbering(tables):
    st, net, _ = tables
    limits = {"aggregate_by": "HASH", "order_by": "DURATION", "result_rows": 7}
    top = statement_report(st, net, None, shipped.shipped_spec(**limits)).collect()
    numbered = statement_report(st, net, None, shipped.shipped_spec(**limits, row_num=True)).collect()
    assert as_multiset(top) == as_multiset(numbered)
    assert sorted(r["row_num"] for r in numbered) == list(range(1, 8))


def test_number_bounds_are_exact_and_reach_the_scan(spark, sf0001):
    from stmtlens.operators.filters import lasted_at_least, memory_between

    # made-up durations around 2.007 s, which as a double times 10**6 is a little too large
    rows = spark.createDataFrame([(2006999,), (2007000,)], "duration_microsec long")
    for limit in (2.007, F.lit(2.007)):
        assert [r[0] for r in rows.where(lasted_at_least(limit)).collect()] == [2007000]
    log = spark.read.parquet(f"{sf0001}/statements.parquet")
    for condition, pushed in (
        (memory_between(1.5, None), "GreaterThanOrEqual(memory_size,1610612736)"),
        (memory_between(None, 4), "LessThanOrEqual(memory_size,4294967296)"),
        (lasted_at_least(2.007), "GreaterThanOrEqual(duration_microsec,2007000)"),
    ):
        assert pushed in log.where(condition)._jdf.queryExecution().executedPlan().toString()


def test_settings_grammar_takes_no_line_break_or_foreign_letter(spark):
    from stmtlens.functions.timelabels import time_label
    from stmtlens.spec import NOW_RELATIVE_RE, TIME_PATTERN_RE, SpecError, time_pattern

    texts = spark.createDataFrame([("C-D2\n", "YYYYä"), ("C-D2", "YYYY-MM")], "a string, b string")
    assert [tuple(r) for r in texts.select(F.col("a").rlike(NOW_RELATIVE_RE), F.col("b").rlike(TIME_PATTERN_RE)).collect()] == [(False, False), (True, True)]
    with pytest.raises(SpecError):
        time_pattern("YYYYä")
    day = F.lit("2026-02-02 03:04:05").cast("timestamp_ntz")
    labels = spark.createDataFrame([("DYYYYY",), ("DDYYYY",)], "p string").select(time_label(day, F.col("p"))).collect()
    assert [r[0] for r in labels] == ["MON2026", "022026"]


def test_numbering_puts_null_keys_last_and_breaks_ties(spark):
    # made-up rows: two NULL keys, a tie on 5, and distinct tie-breakers
    rows = [(None, "a"), (5, "b"), (5, "a"), (7, "c"), (None, "b"), (1, "d")]
    df = spark.createDataFrame(rows, "k int, tie string").repartition(3)
    got = number_rows(df, [F.col("k").desc_nulls_last(), F.col("tie").asc_nulls_last()]).collect()
    ordered = sorted(got, key=lambda r: r["row_num"])
    assert [(r["k"], r["tie"]) for r in ordered] == [(7, "c"), (5, "a"), (5, "b"), (1, "d"), (None, "a"), (None, "b")]


def test_numbering_an_empty_frame(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, [F.col("k").desc()]).collect() == []
