"""Text expressions: patterns, error labels and the SQL abbreviation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stmtlens.spec import SQL_PREFIX_LENGTH, SQL_TEXT_UNLIMITED


@dataclass(frozen=True)
class PatternColumns:
    """A LIKE pattern held per report row, prepared once per report.

    ``match_all`` is true when the pattern is only ``%`` (a NULL check);
    ``escaped`` is the pattern with each backslash doubled.
    """

    match_all: Column
    escaped: Column


def escape_pattern(pattern: Column) -> Column:
    """Double each backslash: Spark reads it as an escape, the report does not."""
    return F.replace(pattern, F.lit("\\"), F.lit("\\\\"))


def pattern_columns(pattern: Column, upper: bool = False) -> tuple[Column, Column]:
    """``(match_all, escaped)`` for a pattern column, optionally upper-cased."""
    text = F.upper(pattern) if upper else pattern
    return pattern.rlike("^%+$"), escape_pattern(text)


def like(value: Column, pattern: Column | str | PatternColumns) -> Column:
    """``value LIKE pattern`` with ``%`` and ``_`` only; backslash is ordinary.

    Spark reads a backslash in a pattern as an escape, so each one is doubled
    first.  NULL values never match, not even ``'%'``.
    """
    if isinstance(pattern, str):
        if pattern and set(pattern) == {"%"}:
            return value.isNotNull()
        return value.like(pattern.replace("\\", "\\\\"))
    if isinstance(pattern, PatternColumns):
        return F.when(pattern.match_all, value.isNotNull()).otherwise(F.like(value, pattern.escaped))
    return F.like(value, escape_pattern(pattern))


def sql_prefix(statement_string: Column) -> Column:
    """The first 5,000 characters, the part that searches and comparisons see."""
    return F.substring(statement_string, 1, SQL_PREFIX_LENGTH)


def error_label(error_code: Column, error_text: Column) -> Column:
    """``'<code>'`` for an empty text, else ``'<code> (<text>)'``; NULL in, NULL out."""
    return F.when(
        error_text == "", error_code.cast("string")
    ).otherwise(F.concat(error_code.cast("string"), F.lit(" ("), error_text, F.lit(")")))


def uniform_or_various(low: Column, high: Column) -> Column:
    """The common value when a group's minimum equals its maximum, else ``'various'``.

    NULL members are ignored; a group of NULLs stays NULL.
    """
    return F.when(low.eqNullSafe(high), low).otherwise(F.lit("various"))


def abbreviate_sql(text: Column, max_length: Column | int | None = 40) -> Column:
    """Shorten SQL the report's way, then cut it to ``max_length`` characters.

    When the first ``FROM`` (any case, no word boundary) starts after position
    15, keep the text through its first blank, add ``...`` and resume one
    character before ``FROM``.  ``None`` or -1 as the length means 9999.
    """
    from_pos = F.locate("FROM", F.upper(text))
    blank_pos = F.locate(" ", text)
    shortened = F.when(from_pos <= 15, text).otherwise(
        F.concat(F.substring(text, F.lit(1), blank_pos), F.lit("..."), F.substr(text, from_pos - 1))
    )
    if max_length is None:
        max_length = SQL_TEXT_UNLIMITED
    if isinstance(max_length, int):
        length = F.lit(SQL_TEXT_UNLIMITED if max_length == -1 else max_length)
    else:
        length = F.when(max_length == -1, F.lit(SQL_TEXT_UNLIMITED)).otherwise(max_length)
    return F.substring(shortened, F.lit(1), length)
