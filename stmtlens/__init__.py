"""stmtlens: find the expensive statements in a database's SQL execution log.

The library filters a statement log by time window, user, host, operation,
error, resource use or SQL text; adds server-side network time and per-location
memory; groups by any mix of ten dimensions; and ranks the groups by elapsed
time, CPU, memory, execution count, text length or recency.  Every step is a
DataFrame transformation, so the work runs on the cluster's executors.
"""

from stmtlens.operators.format import format_report
from stmtlens.plans.report import statement_report
from stmtlens.spec import ReportSpec, SpecError

__all__ = ["ReportSpec", "SpecError", "format_report", "statement_report"]
