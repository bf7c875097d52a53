"""Plans: the end-to-end report, saved-report batches and the named queries."""

from stmtlens.plans.report import enriched_statements, grouped_report, statement_report

__all__ = ["enriched_statements", "grouped_report", "statement_report"]
