"""Report operators: selection, enrichment, grouping, ranking and formatting."""

from stmtlens.operators.aggregate import aggregate_statements, dimension_columns, narrow_statements, with_measures
from stmtlens.operators.enrich import location_peaks, location_summary, with_locations, with_network_io
from stmtlens.operators.filters import (
    attribute_filter,
    filter_statements,
    in_window,
    last_days,
    select_statements,
)
from stmtlens.operators.format import REPORT_COLUMNS, format_report
from stmtlens.operators.rank import number_rows, report_order, top_rows

__all__ = [
    "REPORT_COLUMNS",
    "aggregate_statements",
    "attribute_filter",
    "dimension_columns",
    "filter_statements",
    "format_report",
    "in_window",
    "last_days",
    "location_peaks",
    "location_summary",
    "narrow_statements",
    "number_rows",
    "report_order",
    "select_statements",
    "top_rows",
    "with_locations",
    "with_measures",
    "with_network_io",
]
