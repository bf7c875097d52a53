"""The physical plans stay distributed, JVM-side and pushed down."""

from __future__ import annotations

import contextlib
import io

from helpers import as_multiset
from stmtlens.plans import shipped
from stmtlens.plans.groupings import by_hash
from stmtlens.plans.rankings import top_by_duration
from stmtlens.plans.report import grouped_report
from stmtlens.plans.selections import statement_selection_default


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_no_python_udf_or_nested_loop_join(spark, sf001):
    st, net, loc = shipped.statements(spark, sf001), shipped.network_io(spark, sf001), shipped.locations(spark, sf001)
    text = plan_text(grouped_report(st, net, loc, shipped.shipped_spec()))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "NestedLoopJoin", "CartesianProduct"):
        assert bad not in text


def test_window_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(statement_selection_default(spark, sf001))
    assert "GreaterThanOrEqual(start_time" in text and "LessThanOrEqual(start_time" in text


def test_grouping_reads_only_needed_columns(spark, sf001):
    schemas = [line for line in plan_text(by_hash(spark, sf001)).splitlines() if line.startswith("ReadSchema")]
    statements_schema = next(s for s in schemas if "statement_string" in s)
    for unused in ("parameters", "error_code", "records", "lock_wait_duration", "application_source"):
        assert unused not in statements_schema


def test_top_n_uses_a_bounded_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(top_by_duration(spark, sf001))


def test_unused_side_table_is_not_joined(spark, sf001):
    st, net, loc = shipped.statements(spark, sf001), shipped.network_io(spark, sf001), shipped.locations(spark, sf001)
    df = grouped_report(st, net, loc, shipped.shipped_spec(aggregate_by="HASH")).select("statement_hash", "executions")
    assert "locations" not in plan_text(df)


def test_report_reads_the_log_once(spark, sf001):
    st, net, loc = shipped.statements(spark, sf001), shipped.network_io(spark, sf001), shipped.locations(spark, sf001)
    text = plan_text(grouped_report(st, net, loc, shipped.shipped_spec()))
    assert len([line for line in text.splitlines() if line.startswith("ReadSchema") and "statement_string" in line]) == 1
    assert text.count("\nLocation: InMemoryFileIndex") == 3


def test_windows_skip_partitions_and_row_groups_of_a_loaded_log(spark, sf001, scratch):
    from stmtlens.plans import selections
    from stmtlens.sources.loads import load_statement_log

    folder = f"{scratch}/loaded-log"
    load_statement_log(spark, f"{sf001}/statements.parquet", "t_log_with_skipping").write.partitionBy("start_date").parquet(f"{folder}/statements.parquet")
    for name in ("last_days", "absolute", "open_bounds", "now_relative", "anchored", "utc"):
        query = getattr(selections, f"window_{name}")
        text = plan_text(query(spark, folder))
        partitions = next(line for line in text.splitlines() if line.startswith("PartitionFilters"))
        pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
        assert "start_date" in partitions and "start_micros" in pushed, name
        assert as_multiset(query(spark, folder).collect()) == as_multiset(query(spark, sf001).collect())
