"""The report sink: the formatted report as a CSV table with a header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtlens.sources.loads import save_table

# A header, blanks kept (numbers are right-aligned by padding), and quotes doubled
# inside quoted values, so that a backslash is an ordinary character.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def _written(text: Column) -> Column:
    """Text on one line: NULL is ``\\N``, and backslashes and line breaks are escaped."""
    line = F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return F.coalesce(line, F.lit("\\N"))


def _read(line: Column) -> Column:
    """The text that :func:`_written` was given."""
    line = F.coalesce(line, F.lit(""))
    parts = F.transform(F.split(line, r"\\\\", -1), lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(line != "\\N", F.array_join(parts, "\\"))


def write_report(report: DataFrame, table: str) -> DataFrame:
    """Save a formatted report as the CSV table ``table``, replacing the last one.

    Returns the report as read back.  Every text returns exactly, and each row is one
    line, so large files can still be split.  Rows are written in report order across
    the part files.
    """
    texts = {name for name, kind in report.dtypes if kind == "string"}
    lines = report.select(*[_written(F.col(c)).alias(c) if c in texts else F.col(c) for c in report.columns])
    saved = save_table(lines, table, fmt="csv", options=CSV_OPTIONS)
    return saved.select(*[_read(F.col(c)).alias(c) if c in texts else F.col(c) for c in report.columns])
