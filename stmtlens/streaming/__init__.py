"""Structured Streaming jobs over the statement log."""

from stmtlens.streaming.ingest import start_statement_log_stream
from stmtlens.streaming.slices import read_slice_totals, start_slice_totals_stream

__all__ = ["read_slice_totals", "start_slice_totals_stream", "start_statement_log_stream"]
