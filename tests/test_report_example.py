"""The report on small hand-made logs, checked against hand-computed answers.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from helpers import locations_df, network_df, statements_df
from stmtlens import ReportSpec, format_report, statement_report

WINDOW = dict(begin_time="2024/01/13 00:00:00", end_time="2024/01/15 00:00:00")


@pytest.fixture(scope="module")
def example(spark):
    """Three executions in one second; one network match; four location rows."""
    t = dt.datetime(2024, 1, 14, 10, 0, 0)
    st = statements_df(
        spark,
        [
            dict(start_time=t.replace(microsecond=100000), duration_microsec=1000000, cpu_time=500000,
                 lock_wait_duration=3000, records=10, memory_size=1073741824, statement_execution_id=1,
                 network_message_id=1),
            dict(start_time=t.replace(microsecond=900000), duration_microsec=2000000, cpu_time=-1,
                 lock_wait_duration=0, records=-1, memory_size=536870912, statement_execution_id=0,
                 network_message_id=2),
            dict(start_time=t.replace(microsecond=950000), duration_microsec=2000000, cpu_time=1500000,
                 lock_wait_duration=1000, records=10, memory_size=None, statement_execution_id=3,
                 network_message_id=3),
        ],
    )
    net = network_df(spark, [("host0", 30003, 1, 7, 900000)])
    loc = locations_df(
        spark,
        [(1, "host0", 30003, 1048576), (1, "host0", 30003, 3145728), (1, "host1", 30003, 1572864), (0, "host0", 30003, 1048576)],
    )
    return st, net, loc


def test_worked_example_default_settings(example):
    st, net, loc = example
    rows = statement_report(st, net, loc, ReportSpec(**WINDOW)).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["start_time"] == "2024/01/14 10:00:00"
    assert r["executions"] == 3
    assert r["elapsed_ms"] == Decimal("5000.00")
    assert r["cpu_ms"] == Decimal("2000.00")
    assert r["ela_per_exec_ms"] == Decimal("1666.66")
    assert r["srv_per_exec_ms"] == Decimal("300.00")
    assert r["rec_per_exec"] == Decimal("6.66")
    assert r["lock_per_exec_ms"] == Decimal("1.33")
    assert r["cpu_per_exec_ms"] == Decimal("666.66")
    assert r["mem_used_gb"] == Decimal("1.50")
    assert r["mem_per_exec_gb"] == Decimal("0.50")
    assert r["error"] == "0"
    assert r["sql_len"] == 26
    assert r["sql_text"] == "SELECT ... FROM t"
    assert r["location_statistics"] == "3 MB (host0:30003);2 MB (host1:30003)"
    assert r["conn_id"] == "7" and r["operation"] == "EXECUTE"


def test_formatted_report_pads_and_fills(example, spark):
    st, _, _ = example
    typed = statement_report(st, None, None, ReportSpec(**WINDOW))
    row = format_report(typed).collect()[0].asDict()
    assert row["srv_per_exec_ms"] == "n/a"
    assert row["location_statistics"] == ""
    assert row["elapsed_ms"] == "       5000.00"
    assert row["executions"] == "         3"
    assert row["sql_len"] == "     26"
    assert row["conn_id"] == "         7"


def test_two_network_matches_double_the_statement(spark):
    st = statements_df(spark, [dict(start_time=dt.datetime(2024, 1, 14), network_message_id=5)])
    net = network_df(spark, [("host0", 30003, 5, 7, 1000), ("host0", 30003, 5, 7, 3000)])
    r = statement_report(st, net, None, ReportSpec(**WINDOW)).collect()[0]
    assert r["executions"] == 2
    assert r["elapsed_ms"] == Decimal("2000.00")
    assert r["srv_per_exec_ms"] == Decimal("2.00")


def test_no_network_match_gives_null_server_time(spark):
    st = statements_df(spark, [dict(start_time=dt.datetime(2024, 1, 14))])
    net = network_df(spark, [("host9", 30003, 1, 7, 1000)])
    r = statement_report(st, net, None, ReportSpec(**WINDOW)).collect()[0]
    assert r["srv_per_exec_ms"] is None


def test_guard_limits_differ(spark):
    st = statements_df(
        spark,
        [dict(start_time=dt.datetime(2024, 1, 14), cpu_time=1073741824000000, memory_size=1073741824000000,
              records=100000000000)],
    )
    r = statement_report(st, None, None, ReportSpec(**WINDOW)).collect()[0]
    assert r["cpu_ms"] == Decimal("1073741824000.00")
    assert r["mem_used_gb"] == Decimal("0.00")
    assert r["rec_per_exec"] == Decimal("100000000000.00")


def test_collapsed_dimensions_show_filter_text(spark):
    st = statements_df(spark, [dict(start_time=dt.datetime(2024, 1, 14), host="host7")])
    r = statement_report(st, None, None, ReportSpec(**WINDOW, aggregate_by="HASH", host="host%")).collect()[0]
    assert (r["host"], r["operation"], r["start_time"], r["conn_id"]) == ("host%", "TOTAL", "any", "any")
    assert (r["error"], r["bind_values"], r["app_user"]) == ("any", "any", "any")


def test_error_labels(spark):
    day = dt.datetime(2024, 1, 14)
    st = statements_df(
        spark,
        [
            dict(start_time=day, error_code=101, error_text="boom", network_message_id=1),
            dict(start_time=day, error_code=101, error_text="", network_message_id=2),
            dict(start_time=day, error_code=101, error_text=None, network_message_id=3),
        ],
    )
    rows = statement_report(st, None, None, ReportSpec(**WINDOW, aggregate_by="ERROR")).collect()
    assert sorted((r["error"] for r in rows), key=str) == sorted(["101 (boom)", "101", None], key=str)


def test_texts_differing_after_5000_characters_are_uniform(spark):
    base = "SELECT " + "x" * 6000 + " FROM t"
    day = dt.datetime(2024, 1, 14)
    st = statements_df(
        spark,
        [dict(start_time=day, statement_string=base + "A", network_message_id=1),
         dict(start_time=day, statement_string=base + "B", network_message_id=2)],
    )
    r = statement_report(st, None, None, ReportSpec(**WINDOW, aggregate_by="HASH")).collect()[0]
    assert r["sql_text"] != "various"


def test_min_text_length_keeps_whole_group(spark):
    day = dt.datetime(2024, 1, 14)
    st = statements_df(
        spark,
        [dict(start_time=day, statement_string="x" * 10, network_message_id=1),
         dict(start_time=day, statement_string="y" * 30, network_message_id=2)],
    )
    rows = statement_report(st, None, None, ReportSpec(**WINDOW, aggregate_by="HASH", min_sql_text_length=20)).collect()
    assert len(rows) == 1 and rows[0]["executions"] == 2 and rows[0]["sql_len"] == 20
    rows = statement_report(st, None, None, ReportSpec(**WINDOW, aggregate_by="HASH", min_sql_text_length=21)).collect()
    assert rows == []


def test_wide_values_are_never_cut(spark):
    st = statements_df(spark, [dict(start_time=dt.datetime(2024, 1, 14), cpu_time=12345678901230)])
    row = format_report(statement_report(st, None, None, ReportSpec(**WINDOW))).collect()[0]
    assert row["cpu_ms"] == "12345678901.23"


def test_empty_selection_gives_no_rows_even_fully_collapsed(spark):
    st = statements_df(spark, [dict(start_time=dt.datetime(2020, 1, 1))])
    assert statement_report(st, None, None, ReportSpec(**WINDOW, aggregate_by="")).collect() == []


def test_window_bounds_are_inclusive(spark):
    st = statements_df(
        spark,
        [
            dict(start_time=dt.datetime(2024, 1, 13), network_message_id=1),
            dict(start_time=dt.datetime(2024, 1, 15), network_message_id=2),
            dict(start_time=dt.datetime(2024, 1, 15, 0, 0, 0, 1), network_message_id=3),
        ],
    )
    r = statement_report(st, None, None, ReportSpec(**WINDOW, aggregate_by="")).collect()[0]
    assert r["executions"] == 2


def test_null_user_dropped_null_source_kept(spark):
    day = dt.datetime(2024, 1, 14)
    st = statements_df(
        spark,
        [dict(start_time=day, app_user=None, network_message_id=1),
         dict(start_time=day, application_source=None, network_message_id=2)],
    )
    r = statement_report(st, None, None, ReportSpec(**WINDOW, aggregate_by="")).collect()[0]
    assert r["executions"] == 1


def test_operation_setting_matches_by_substring(spark):
    day = dt.datetime(2024, 1, 14)
    ops = ["EXECUTE_DDL", "EXECUTE", "SELECT", "INSERT"]
    st = statements_df(spark, [dict(start_time=day, operation=o, network_message_id=i) for i, o in enumerate(ops)])
    rows = statement_report(st, None, None, ReportSpec(**WINDOW, aggregate_by="OPERATION", operations="EXECUTE_DDL")).collect()
    assert sorted(r["operation"] for r in rows) == ["EXECUTE", "EXECUTE_DDL"]
    rows = statement_report(st, None, None, ReportSpec(**WINDOW, aggregate_by="OPERATION")).collect()
    assert sorted(r["operation"] for r in rows) == ["EXECUTE", "EXECUTE_DDL", "INSERT"]


def test_backslash_is_an_ordinary_pattern_character(spark):
    st = statements_df(spark, [dict(start_time=dt.datetime(2024, 1, 14), application_source="a\\b")])
    rows = statement_report(st, None, None, ReportSpec(**WINDOW, app_source="a\\b")).collect()
    assert len(rows) == 1


def test_sql_search_looks_only_at_the_first_5000_characters(spark):
    st = statements_df(spark, [dict(start_time=dt.datetime(2024, 1, 14), statement_string="x" * 5000 + "needle")])
    assert statement_report(st, None, None, ReportSpec(**WINDOW, sql_pattern="%NEEDLE%")).collect() == []
    st2 = statements_df(spark, [dict(start_time=dt.datetime(2024, 1, 14), statement_string="x" * 4990 + "needle")])
    assert len(statement_report(st2, None, None, ReportSpec(**WINDOW, sql_pattern="%NEEDLE%")).collect()) == 1


def test_utc_mode_labels_shifted_time(spark):
    st = statements_df(spark, [dict(start_time=dt.datetime(2024, 1, 14, 0, 30))])
    spec = ReportSpec(**WINDOW, timezone="UTC", utc_offset_seconds=3600)
    r = statement_report(st, None, None, spec).collect()[0]
    assert r["start_time"] == "2024/01/13 23:30:00"


def test_top_n_does_not_extend_for_ties(spark):
    day = dt.datetime(2024, 1, 14)
    st = statements_df(spark, [dict(start_time=day, statement_hash=f"h{i}", network_message_id=i) for i in range(5)])
    rows = statement_report(st, None, None, ReportSpec(**WINDOW, aggregate_by="HASH", order_by="DURATION", result_rows=3)).collect()
    assert [r["row_num"] for r in rows] == [1, 2, 3]
    assert [r["statement_hash"] for r in rows] == ["h0", "h1", "h2"]
