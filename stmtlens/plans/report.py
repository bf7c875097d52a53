"""The expensive-statement report as one lazy Spark plan.

``statement_report`` composes the operators in the report's order: select the
statements of the window, add network timings, add the location summary,
group by the chosen dimensions, drop short texts, rank and cut to N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtlens.functions.settings import SettingColumns
from stmtlens.operators.aggregate import aggregate_statements, narrow_statements, with_measures
from stmtlens.operators.enrich import location_summary, with_locations, with_network_io
from stmtlens.operators.filters import select_statements
from stmtlens.operators.format import REPORT_COLUMNS
from stmtlens.operators.rank import RANK_KEYS, number_rows, report_order, top_rows
from stmtlens.spec import DIMENSION_COLUMNS, ReportSpec


def enriched_statements(
    statements: DataFrame,
    network_io: DataFrame | None,
    locations: DataFrame | None,
    s: SettingColumns,
) -> DataFrame:
    """Selected, narrowed statements with ``server_duration`` and ``location_statistics``.

    A missing side table acts as an empty one.
    """
    selected = narrow_statements(select_statements(statements, s))
    if locations is not None:
        selected = with_locations(selected, location_summary(locations))
    else:
        selected = selected.withColumn("location_statistics", F.lit(None).cast("string"))
    if network_io is not None:
        return with_network_io(selected, network_io)
    return selected.withColumn("server_duration", F.lit(None).cast("bigint"))


def grouped_report(
    statements: DataFrame,
    network_io: DataFrame | None,
    locations: DataFrame | None,
    spec: ReportSpec,
) -> DataFrame:
    """The report's groups with exact sums and derived values, not yet ranked."""
    s = SettingColumns.from_spec(spec)
    enriched = enriched_statements(statements, network_io, locations, s)
    return with_measures(aggregate_statements(enriched, s), s)


def statement_report(
    statements: DataFrame,
    network_io: DataFrame | None,
    locations: DataFrame | None,
    spec: ReportSpec,
) -> DataFrame:
    """The typed report: 23 columns in report order, ranked.

    ``row_num`` is added when the spec has a row limit or asks for it.  A limit
    alone takes a top-k, which passes that many rows through one task; for limits
    too large for that, set ``row_num`` as well, and all groups are numbered across
    the cluster (see :func:`stmtlens.operators.rank.number_rows`).
    """
    s = SettingColumns.from_spec(spec)
    groups = grouped_report(statements, network_io, locations, spec)
    order = report_order(s)
    columns = list(REPORT_COLUMNS)
    if spec.row_num:
        # Numbering keeps what it is given, so it is given only what is shown or sorted by.
        sorted_by = [RANK_KEYS[spec.order_by]] if spec.order_by in RANK_KEYS else []
        narrow = groups.select(*dict.fromkeys([*columns, *DIMENSION_COLUMNS, *sorted_by]))
        numbered = number_rows(narrow, order).select(*columns, "row_num")
        return numbered if spec.result_rows is None else numbered.where(F.col("row_num") <= spec.result_rows)
    if spec.result_rows is not None:
        return top_rows(groups, order, spec.result_rows).select(*columns, "row_num")
    return groups.orderBy(*order).select(*columns)
