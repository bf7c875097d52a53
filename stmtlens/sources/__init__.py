"""Sources and sinks: the three log tables, saved settings, loads and the report sink."""

from stmtlens.sources.tables import (
    LOCATIONS_SCHEMA,
    NETWORK_IO_SCHEMA,
    REPORT_RUNS_SCHEMA,
    REPORT_SPECS_SCHEMA,
    STATEMENTS_SCHEMA,
    conform,
    read_locations,
    read_network_io,
    read_report_runs,
    read_report_specs,
    read_statements,
)

__all__ = [
    "LOCATIONS_SCHEMA",
    "NETWORK_IO_SCHEMA",
    "REPORT_RUNS_SCHEMA",
    "REPORT_SPECS_SCHEMA",
    "STATEMENTS_SCHEMA",
    "conform",
    "read_locations",
    "read_network_io",
    "read_report_runs",
    "read_report_specs",
    "read_statements",
]
