"""Table loads and streaming ingestion: typed, whole, and safe to rerun."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset, statements_df
from stmtlens.plans.loads import location_stats_load, network_io_load, statement_log_load
from stmtlens.sources.loads import load_statement_log, with_skipping_columns
from stmtlens.sources.retention import create_totals, hourly_totals, read_totals, thin_out
from stmtlens.sources.tables import SchemaError, STATEMENTS_SCHEMA, conform
from stmtlens.streaming import read_slice_totals, start_slice_totals_stream, start_statement_log_stream
from stmtlens.streaming.slices import slice_partials


def test_statement_log_load_keeps_every_row_and_reruns_cleanly(spark, sf001):
    source = spark.read.parquet(f"{sf001}/statements.parquet")
    first = statement_log_load(spark, sf001, table="t_statement_log")
    again = statement_log_load(spark, sf001, table="t_statement_log")
    assert first.count() == again.count() == source.count()
    assert "start_date" in again.columns
    loaded = again.drop("start_date")
    assert as_multiset(loaded.select(*source.columns).collect()) == as_multiset(source.collect())
    bad = again.where(F.col("start_date") != F.to_date("start_time")).count()
    assert bad == 0


def test_thinning_out_keeps_every_total(spark, scratch, monkeypatch):
    keep_from = dt.datetime(2026, 2, 14)
    old = [dict(start_time=keep_from - dt.timedelta(minutes=m), host=h, lock_wait_duration=None, cpu_time=-1) for m, h in ((1, "a"), (2, "a"), (2, None), (3000, "a"))]
    new = [dict(start_time=keep_from), dict(start_time=None)]
    late = [old[0], dict(start_time=keep_from - dt.timedelta(days=90)), new[0]]
    source, log, totals = f"{scratch}/{uuid.uuid4()}", f"t_log_{uuid.uuid4().hex}", f"t_totals_{uuid.uuid4().hex}"
    statements_df(spark, old + new).write.parquet(source)
    load_statement_log(spark, source, log)
    create_totals(spark, totals)

    def state():
        return as_multiset(read_totals(spark, totals).collect()), as_multiset(spark.table(log).select(*STATEMENTS_SCHEMA.fieldNames()).collect())

    def expected(older, recent):
        return as_multiset(hourly_totals(statements_df(spark, older)).collect()), as_multiset(statements_df(spark, recent).collect())

    def fails(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:  # the run ends after the totals are written
        broken.setattr("stmtlens.sources.retention._replace", fails)
        with pytest.raises(OSError):
            thin_out(spark, log, totals, keep_from)
    assert state() == expected(old, old + new)
    for _ in range(2):
        thin_out(spark, log, totals, keep_from)
        assert state() == expected(old, new)
    with_skipping_columns(statements_df(spark, late)).select(*spark.table(log).columns).write.insertInto(log)
    thin_out(spark, log, totals, keep_from)
    assert state() == expected(old + late[:2], new + late[2:])


def test_side_table_loads(spark, sf001):
    assert network_io_load(spark, sf001, table="t_net").count() == spark.read.parquet(f"{sf001}/network_io.parquet").count()
    assert location_stats_load(spark, sf001, table="t_loc").count() == spark.read.parquet(f"{sf001}/locations.parquet").count()


def test_conform_rejects_columns_that_do_not_cast(spark):
    df = statements_df(spark, [{}]).withColumn("port", F.lit(1.5))
    with pytest.raises(SchemaError):
        conform(df, STATEMENTS_SCHEMA)
    with pytest.raises(SchemaError):
        conform(statements_df(spark, [{}]).drop("host"), STATEMENTS_SCHEMA)


def test_conform_fails_on_text_that_does_not_parse(spark):
    df = statements_df(spark, [{}]).withColumn("port", F.lit("not a port"))
    with pytest.raises(Exception):
        conform(df, STATEMENTS_SCHEMA).collect()


def _batches(spark):
    """Made-up log rows in three appends: a late row and a repeated row included."""
    base = dt.datetime(2026, 2, 14, 10, 0, 0)
    first = [dict(start_time=base + dt.timedelta(minutes=i), network_message_id=i, duration_microsec=1000 * i) for i in range(10)]
    second = [dict(start_time=base + dt.timedelta(minutes=40), network_message_id=40)] * 2
    late = [dict(start_time=base - dt.timedelta(days=2), network_message_id=99, host="late-host")]
    return [statements_df(spark, rows) for rows in (first, second, late)]


def test_stream_load_survives_restarts_without_loss_or_doubling(spark, scratch):
    run = f"{scratch}/stream-{uuid.uuid4().hex}"
    landing, table, checkpoint = f"{run}/landing", f"{run}/table", f"{run}/checkpoint"
    written = []
    for batch in _batches(spark):
        batch.write.mode("append").parquet(landing)
        written.extend(batch.collect())
        start_statement_log_stream(spark, landing, table, checkpoint).awaitTermination()
    # a restart with nothing new must not write anything again
    start_statement_log_stream(spark, landing, table, checkpoint).awaitTermination()
    result = spark.read.parquet(table)
    assert as_multiset(result.select(*STATEMENTS_SCHEMA.fieldNames()).collect()) == as_multiset(written)


def test_streaming_slice_totals_equal_the_batch_totals(spark, scratch):
    run = f"{scratch}/slices-{uuid.uuid4().hex}"
    landing, partials, checkpoint = f"{run}/landing", f"{run}/partials", f"{run}/checkpoint"
    everything = None
    for batch in _batches(spark):
        batch.write.mode("append").parquet(landing)
        everything = batch if everything is None else everything.unionByName(batch)
        start_slice_totals_stream(spark, landing, partials, checkpoint).awaitTermination()
    start_slice_totals_stream(spark, landing, partials, checkpoint).awaitTermination()
    streamed = read_slice_totals(spark, partials)
    once = slice_partials(everything).select(
        "slice_start", "host", F.col("executions").cast("bigint"),
        (F.col("duration_microsec") / 1000).cast("decimal(18,2)").alias("elapsed_ms"),
    )
    assert as_multiset(streamed.collect()) == as_multiset(once.collect())
    assert streamed.where(F.col("host") == "late-host").count() == 1


def test_csv_report_keeps_padding_and_placeholders(spark, sf0001):
    from stmtlens.plans.reports import expensive_statement_report, report_csv_export

    written = report_csv_export(spark, sf0001, table="t_report_csv")
    expected = expensive_statement_report(spark, sf0001)
    got = written.select(*expected.columns)
    assert as_multiset(got.collect()) == as_multiset(expected.collect())
    assert written.where(F.col("executions").startswith(" ")).count() == written.count()


def test_csv_report_returns_hard_text_exactly(spark):
    from stmtlens.sources.sink import write_report

    # made-up texts that a CSV file could confuse
    hard = [None, "", " ", "\\N", "\\", "\\\\n", "\\\n", "a\nb", "a\r\nb", 'q"q', '"', "a,b", " lead", "trail ", "\\\\N", '\\"']
    rows = spark.createDataFrame([(i, x, x) for i, x in enumerate(hard)], "row_num long, x string, y string")
    got = write_report(rows, "t_hard_text").orderBy("row_num").collect()
    assert [(r["x"], r["y"]) for r in got] == [(x, x) for x in hard]


def test_formatted_report_reads_in_rank_order(spark, sf0001):
    from stmtlens.plans.reports import expensive_statement_report

    numbers = [r["row_num"] for r in expensive_statement_report(spark, sf0001).collect()]
    assert numbers == list(range(1, len(numbers) + 1))


def test_loaded_log_prunes_dates_and_gives_the_same_report(spark, sf001):
    import contextlib
    import io

    from stmtlens import statement_report
    from stmtlens.plans import shipped

    table = statement_log_load(spark, sf001, table="t_statement_log_pruned")
    spec = shipped.shipped_spec(aggregate_by="HASH")
    net = shipped.network_io(spark, sf001)
    from_table = statement_report(table, net, None, spec)
    from_files = statement_report(shipped.statements(spark, sf001), net, None, spec)
    assert as_multiset(from_table.collect()) == as_multiset(from_files.collect())
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        from_table.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(start_date" in out.getvalue()


def test_conform_widens_integers_and_timestamps(spark):
    df = statements_df(spark, [{}]).withColumn("connection_id", F.col("port")).withColumn(
        "start_time", F.col("start_time").cast("timestamp")
    )
    typed = conform(df, STATEMENTS_SCHEMA)
    assert typed.schema == STATEMENTS_SCHEMA
    assert typed.first()["connection_id"] == 30003


def test_days_of_an_export_are_found_without_moving_its_rows(spark, sf0001):
    from stmtlens.sources.history import _days

    days = _days(spark.read.parquet(f"{sf0001}/statements.parquet"))
    assert "hashpartitioning" not in days._jdf.queryExecution().toString()
    assert days.first()["first"] <= days.first()["last"]
