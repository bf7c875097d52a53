"""Overload, percentiles, shapes of statements and the lasting history, on made-up logs."""

from __future__ import annotations

import datetime as dt
import random
import re
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset, statements_df
from stmtlens.functions.shapes import statement_shape
from stmtlens.operators.lock_waits import lock_suspects
from stmtlens.operators.percentiles import exact_percentiles
from stmtlens.operators.running import peak_running
from stmtlens.operators.slowdowns import duration_changes
from stmtlens.sources.history import create_history, merge_export, read_history

TEN = dt.datetime(2026, 2, 14, 10, 0, 0)


def after(minutes: float) -> dt.datetime:
    return TEN + dt.timedelta(minutes=minutes)


def test_peaks_count_runs_from_earlier_hours(spark):
    minute = 60_000_000
    runs = [
        ("a", 0, 150), ("a", 10, 10), ("a", 20, 5), ("a", 50, 20), ("a", 125, 1),
        ("b", 59, 2), ("b", 60, 1), ("c", 0, 0), ("c", 1, -5),
    ]
    rows = [dict(host=host, start_time=after(at), duration_microsec=lasts * minute) for host, at, lasts in runs]
    found = {(r["host"], r["hour_start"]): (r["peak_running"], r["peak_at"]) for r in peak_running(statements_df(spark, rows)).collect()}
    assert found == {
        ("a", TEN): (2, after(10)),  # the run that ends as another starts doesn't count with it
        ("a", after(120)): (2, after(125)),
        ("b", TEN): (1, after(59)),
        ("b", after(60)): (2, after(60)),
    }


def test_percentiles_are_values_that_occur(spark):
    pick = random.Random(3)
    groups = {"one": [7], "four": [1, 2, 3, 4], "ties": [5] * 99 + [6], "many": [int(pick.lognormvariate(9, 3)) for _ in range(3000)], "below": [-9, -1, 0, 3, 3]}
    df = spark.createDataFrame([(key, value) for key, values in groups.items() for value in values] + [("one", None)], "key string, value long")
    found = {r["key"]: tuple(r)[1:] for r in exact_percentiles(df, "key", "value", (50, 95, 99)).collect()}
    at = lambda values, p: sorted(values)[-(-len(values) * p // 100) - 1]
    assert found == {key: (len(v), at(v, 50), at(v, 95), at(v, 99), max(v)) for key, v in groups.items()}


@pytest.mark.parametrize(
    ("text", "shape"),
    [
        ("SELECT  a\n\tFROM t ", "SELECT a FROM t"),
        ("WHERE x = 'it''s' AND y=12.5e3", "WHERE x = ? AND y=?"),
        ("a 'b' 'c'", "a ? ?"),
        ("t1 -- it's\n, 2x", "t1 , ?"),
        ("a/* 'x' */b /* open 'y'", "a b /* open ?"),
        ('"na--me 1" \'--\' "open', '"na--me 1" ? "open'),
        ("x 'open 12", "x 'open ?"),
        ("/*/ 1 */é9 ñ.3", "é9 ñ.3"),
        ("-1 - 2--3", "-? - ?"),
        ("''", "?"),
        ("", ""),
    ],
)
def test_shapes(spark, text, shape):
    assert spark.createDataFrame([(text,)], "text string").select(statement_shape(F.col("text"))).first()[0] == shape


def read_by_hand(text: str) -> str:
    """The same reading, one character after another."""
    out, i = "", 0
    while i < len(text):
        if text.startswith("--", i):
            i = text.find("\n", i) if "\n" in text[i:] else len(text)
            out += " "
        elif text.startswith("/*", i) and "*/" in text[i + 2 :]:
            i, out = text.index("*/", i + 2) + 2, out + " "
        elif text[i] == '"' and '"' in text[i + 1 :]:
            end = text.index('"', i + 1) + 1
            i, out = end, out + text[i:end]
        elif text[i] == "'" and "'" in text[i + 1 :]:
            while text.startswith("'", i) and "'" in text[i + 1 :]:
                i = text.index("'", i + 1) + 1
            out += "?"
        elif text[i].isalpha() or text[i] in "0123456789_.":
            end = i
            while end < len(text) and (text[end].isalpha() or text[end] in "0123456789_."):
                end += 1
            i, out = end, out + ("?" if text[i] in "0123456789" else text[i:end])
        else:
            i, out = i + 1, out + text[i]
    return re.sub("[ \t\r\n]+", " ", out).strip(" ")


def test_shapes_of_console_texts(spark, sf001):
    typed = spark.read.parquet(f"{sf001}/console_statements.parquet").where("statement_string is not null")
    rows = typed.select("statement_string", statement_shape(F.col("statement_string")).alias("shape")).collect()
    assert [r["shape"] for r in rows] == [read_by_hand(r["statement_string"]) for r in rows]


def test_history_takes_each_execution_once(spark):
    base = dict(start_time=TEN, statement_string="SELECT 1")
    rows = [base, base, {**base, "app_user": None, "db_user": "u"}, {**base, "app_user": "u", "db_user": None}, {**base, "statement_string": "select 1"}]
    rows += [{**base, "start_time": None}, {**base, "start_time": after(0.00001)}, {**base, "start_time": after(3000)}]
    log = statements_df(spark, rows)
    orders = []
    for parts in ((rows[:4], rows[2:]), (rows[2:], rows[:4])):
        table = f"t_history_{uuid.uuid4().hex}"
        create_history(spark, table)
        for part in (*parts, parts[0]):
            merge_export(statements_df(spark, part), table)
        merge_export(log.limit(0), table)
        orders.append(as_multiset(read_history(spark, table).collect()))
    assert orders[0] == orders[1] == as_multiset(log.distinct().collect())


def test_jobs_go_on_until_a_long_pause(spark):
    from stmtlens.operators.jobs import connection_jobs

    minute = 60_000_000
    runs = [(1, 0, 100, "a"), (1, 10, 1, "b"), (1, 130, 1, "b"), (1, 162, 1, "c"), (1, 162, 1, None), (2, 5, -3, "z"), (2, 35, 1, "y"), (2, 66.001, 0, None), (None, 0, 1, "a")]
    rows = [dict(connection_id=c, start_time=after(at), duration_microsec=lasts * minute, statement_hash=h, error_code=None if h == "b" else int(h == "c")) for c, at, lasts, h in runs]
    found = sorted(tuple(r)[:5] + (r["top_hash"],) for r in connection_jobs(statements_df(spark, rows)).collect())
    assert found == [
        (1, after(0), after(131), 3, 0, "a"),
        (1, after(162), after(163), 2, 1, "c"),
        (2, after(5), after(36), 2, 0, "y"),
        (2, after(66.001), after(66.001), 1, 0, None),
    ]


def test_suspects_run_while_another_connection_waits(spark):
    runs = [
        # connection, start in minutes, minutes, minutes waited, hash
        (1, 10, 5, 2, "w"), (1, 11, 1, 0, "same connection"), (2, 5, 5, 0, "ends as it starts"), (2, 15, 1, 0, "starts as it ends"),
        (2, 12, 1, 0, "b"), (3, 14, 1, 0, "b"), (4, 0, 9000, 0, "long"), (5, 12, 0, 9, "never runs"), (None, 12, 1, 0, "no connection"), (6, 12, 1, 0, None),
        (7, 100, 700, 1, "w"), (8, 400, 1, 0, "b"),
    ]
    rows = [dict(connection_id=c, start_time=after(at), duration_microsec=lasts * 60_000_000, lock_wait_duration=waited, statement_hash=h) for c, at, lasts, waited, h in runs]
    rows += [rows[0], {**rows[4], "host": "elsewhere", "statement_hash": "other host"}]
    assert {tuple(r) for r in lock_suspects(statements_df(spark, rows)).collect()} == {("w", "b", 3, 5), ("w", "long", 3, 5)}
    assert lock_suspects(statements_df(spark, [])).count() == 0


def test_the_day_from_which_a_statement_is_slower(spark):
    day = 24 * 60
    runs = {"slower": [(0, 5), (1, 5), (2, 9), (3, 9)], "faster": [(0, 9), (0, 8), (4, 1)], "same": [(0, 3), (1, 3), (5, 3)], "one day": [(0, 1), (0, 9)]}
    rows = [dict(statement_hash=h, start_time=after(at * day), duration_microsec=took) for h, found in runs.items() for at, took in found]
    found = {r["statement_hash"]: tuple(r)[1:] for r in duration_changes(statements_df(spark, rows)).select("statement_hash", "change_day", "score", "executions_before", "executions_after", "p50_before", "p50_after").collect()}
    date = lambda days: after(days * day).date()
    assert found == {"slower": (date(2), 4, 2, 2, 5, 9), "faster": (date(4), -2, 2, 1, 8, 1), "same": (date(1), 0, 1, 2, 3, 3)}
