"""Report settings as Spark columns.

The report engine reads every setting as a Column.  For one report the columns
are literals (:meth:`SettingColumns.from_spec`) and Catalyst folds every
disabled filter and collapsed dimension away.  For a table of saved settings
(:meth:`SettingColumns.from_frame`) the same engine runs many reports in one
job, each row of settings steering its own rows.

The saved-settings grammar is also checked here as column expressions, so a
whole settings table is validated and resolved on the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtlens.functions.text import PatternColumns, pattern_columns
from stmtlens.functions.timelabels import marked_pattern
from stmtlens.spec import (
    AGGREGATE_BY_RE,
    DIMENSION_TOKENS,
    BEGIN_ANCHORED_RE,
    END_ANCHORED_RE,
    LITERAL_TIME_RE,
    MAX_BOUND,
    MAX_SHIFT_SECONDS,
    MIN_BOUND,
    NOW_RELATIVE_RE,
    ORDER_KEYS,
    TIME_PATTERN_RE,
    TIME_PRESETS,
    TIME_SLICE_RE,
    UNIT_SECONDS,
    ReportSpec,
)

def literal_time(text: Column) -> Column:
    """The instant of a real ``YYYY/MM/DD HH24:MI:SS`` text, else NULL."""

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    fits = text.rlike(LITERAL_TIME_RE) & (part(18, 2) <= 59)
    return F.when(
        fits,
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def _shift_seconds(text: Column, prefix_len: int) -> Column:
    unit = F.substring(text, prefix_len + 1, 1)
    count = F.substring(text, prefix_len + 2, 2**31 - 1).try_cast("decimal(30,0)")
    seconds = F.lit(None).cast("decimal(38,0)")
    for name, factor in UNIT_SECONDS.items():
        seconds = F.when(unit == name, count * factor).otherwise(seconds)
    return F.when(seconds <= MAX_SHIFT_SECONDS, seconds.cast("bigint"))


def _shift(ts: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, ts)


def resolve_bounds(
    begin_time: Column,
    end_time: Column,
    now: Column,
    begin_literal: Column | None = None,
    end_literal: Column | None = None,
) -> tuple[Column, Column]:
    """Resolved ``(begin, end)`` instants; NULL where a setting is invalid.

    ``C`` is ``now``, ``C-<u><n>`` is ``now`` minus n units, ``E-<u><n>`` is the
    literal end minus n units, ``B+<u><n>`` the literal begin plus n units, and
    ``MIN``/``MAX`` the open bounds.  An anchor on a non-literal bound is invalid.
    ``begin_literal``/``end_literal`` may pass :func:`literal_time` of the two
    settings when they are already computed.
    """
    begin_literal = literal_time(begin_time) if begin_literal is None else begin_literal
    end_literal = literal_time(end_time) if end_literal is None else end_literal
    begin = (
        F.when(begin_time == "C", now)
        .when(begin_time.rlike(NOW_RELATIVE_RE), _shift(now, -_shift_seconds(begin_time, 2)))
        .when(begin_time.rlike(END_ANCHORED_RE), _shift(end_literal, -_shift_seconds(begin_time, 2)))
        .when(begin_time == "MIN", F.lit(MIN_BOUND.replace("/", "-")).cast("timestamp_ntz"))
        .otherwise(begin_literal)
    )
    end = (
        F.when(end_time == "C", now)
        .when(end_time.rlike(NOW_RELATIVE_RE), _shift(now, -_shift_seconds(end_time, 2)))
        .when(end_time.rlike(BEGIN_ANCHORED_RE), _shift(begin_literal, _shift_seconds(end_time, 2)))
        .when(end_time == "MAX", F.lit(MAX_BOUND.replace("/", "-")).cast("timestamp_ntz"))
        .otherwise(end_literal)
    )
    return begin, end


def with_literal_times(settings: DataFrame) -> DataFrame:
    """Add ``begin_literal`` and ``end_literal``, computed once per row."""
    return settings.withColumn("begin_literal", literal_time(F.col("begin_time"))).withColumn(
        "end_literal", literal_time(F.col("end_time"))
    )


def settings_problem(prefix: str = "") -> Column:
    """Name of the first grammar rule a row of saved settings breaks, else NULL.

    Checked case-sensitively and without trimming: timezone, order_by,
    aggregate_by, time_aggregate_by, begin_time, end_time, and that an ``E-`` or
    ``B+`` bound is anchored on a literal time.  The bounds are checked without
    a clock, so ``C`` forms are accepted as such, and shifts of any length: one that
    leaves the calendar has no window (see :func:`resolve_bounds`).  The rows need the columns
    of :func:`with_literal_times`.
    """
    names = ("timezone", "order_by", "aggregate_by", "time_aggregate_by", "begin_time", "end_time")
    c = {name: F.col(prefix + name) for name in names}
    begin_literal, end_literal = F.col(prefix + "begin_literal"), F.col(prefix + "end_literal")
    begin_form = (
        (c["begin_time"] == "C")
        | c["begin_time"].rlike(NOW_RELATIVE_RE)
        | (c["begin_time"] == "MIN")
        | begin_literal.isNotNull()
        | c["begin_time"].rlike(END_ANCHORED_RE)
    )
    end_form = (
        (c["end_time"] == "C")
        | c["end_time"].rlike(NOW_RELATIVE_RE)
        | (c["end_time"] == "MAX")
        | end_literal.isNotNull()
        | c["end_time"].rlike(BEGIN_ANCHORED_RE)
    )
    anchored_ok = ~(c["begin_time"].rlike(END_ANCHORED_RE) & end_literal.isNull()) & ~(
        c["end_time"].rlike(BEGIN_ANCHORED_RE) & begin_literal.isNull()
    )
    time_ok = (
        c["time_aggregate_by"].isin(*TIME_PRESETS)
        | (c["time_aggregate_by"].rlike(TIME_SLICE_RE) & F.substring(c["time_aggregate_by"], 3, 2**31 - 1).try_cast("bigint").isNotNull())
        | c["time_aggregate_by"].rlike(TIME_PATTERN_RE)
    )
    rules = [
        ("timezone", c["timezone"].isin("SERVER", "UTC")),
        ("order_by", c["order_by"].isin(*ORDER_KEYS)),
        ("aggregate_by", c["aggregate_by"].rlike(AGGREGATE_BY_RE)),
        ("time_aggregate_by", time_ok),
        ("begin_time", begin_form),
        ("end_time", end_form),
        ("anchor", anchored_ok),
    ]
    problem = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        problem = F.when(F.coalesce(ok, F.lit(False)), problem).otherwise(F.lit(name))
    return problem


@dataclass(frozen=True)
class LimitColumn:
    """A limit held per report row as a whole number of the log's units, NULL where it is off."""

    whole: Column


def whole_limit(limit: Column, unit: int, least: bool) -> Column:
    """The limit in whole units, worked out exactly from its decimal text."""
    exact = limit.cast("decimal(28,12)") * F.lit(unit)
    return (F.ceil(exact) if least else F.floor(exact)).cast("bigint")


@dataclass(frozen=True)
class SettingColumns:
    """Every report setting as a Column, in the saved-settings encoding.

    Numbers use -1 for off, ``only_errors`` is a boolean, ``begin``/``end`` are
    the resolved window bounds in report time and ``shift`` is the number of
    seconds subtracted from server time to get report time (0 unless UTC).
    ``pattern`` is the time pattern, for saved reports with marked tokens (NULL for a ``TS<n>`` slice), and
    ``slice_seconds`` the slice length (NULL otherwise).  For a single report
    the pattern settings stay Python strings so that a plain ``%`` becomes a
    NULL check instead of a LIKE.
    """

    begin: Column
    end: Column
    shift: Column
    host: Column | str
    conn_id: Column
    statement_hash: Column | str
    app_user: Column | str
    db_user: Column | str
    sql_pattern: Column | str
    app_source: Column | str
    error_code: Column
    error_text: Column | str
    only_errors: Column
    sql_text_output_length: Column
    min_mem_gb: Column | LimitColumn
    max_mem_gb: Column | LimitColumn
    min_duration_s: Column | LimitColumn
    min_sql_text_length: Column
    operations: Column | str
    aggregate_by: Column | str
    pattern: Column | str | None
    slice_seconds: Column | int | None
    order_by: Column | str
    result_rows: Column
    literal: bool
    keep: dict[str, Column] | None = None
    collapsed: dict[str, Column] | None = None

    @classmethod
    def from_spec(cls, spec: ReportSpec) -> SettingColumns:
        """Literal columns for one report; disabled settings fold away."""

        def num(value, kind):
            return F.lit(-1 if value is None else value).cast(kind)

        begin, end = spec.window()
        tab = spec.time_aggregate_by
        pattern = TIME_PRESETS.get(tab, tab)
        slice_seconds = None
        if tab.startswith("TS") and tab not in TIME_PRESETS and tab[2:].isdigit():
            pattern, slice_seconds = None, int(tab[2:])
        return cls(
            begin=F.lit(begin.isoformat(sep=" ")).cast("timestamp_ntz"),
            end=F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"),
            shift=F.lit(spec.utc_shift_seconds).cast("bigint"),
            host=spec.host,
            conn_id=num(spec.conn_id, "bigint"),
            statement_hash=spec.statement_hash,
            app_user=spec.app_user,
            db_user=spec.db_user,
            sql_pattern=spec.sql_pattern,
            app_source=spec.app_source,
            error_code=num(spec.error_code, "int"),
            error_text=spec.error_text,
            only_errors=F.lit(spec.only_errors),
            sql_text_output_length=num(spec.sql_text_output_length, "int"),
            min_mem_gb=num(spec.min_mem_gb, "double"),
            max_mem_gb=num(spec.max_mem_gb, "double"),
            min_duration_s=num(spec.min_duration_s, "double"),
            min_sql_text_length=num(spec.min_sql_text_length, "double"),
            operations=spec.operations,
            aggregate_by=spec.aggregate_by,
            pattern=pattern,
            slice_seconds=slice_seconds,
            order_by=spec.order_by,
            result_rows=num(spec.result_rows, "int"),
            literal=True,
        )

    @classmethod
    def from_frame(cls, prefix: str = "s_") -> SettingColumns:
        """Columns of a settings table prepared by :func:`prepare_settings`."""

        def col(name: str) -> Column:
            return F.col(prefix + name)

        def pattern(name: str) -> PatternColumns:
            return PatternColumns(col(f"{name}_match_all"), col(f"{name}_escaped"))

        return cls(
            begin=col("begin_ts"),
            end=col("end_ts"),
            shift=col("shift"),
            host=pattern("host"),
            conn_id=col("conn_id"),
            statement_hash=pattern("statement_hash"),
            app_user=pattern("app_user"),
            db_user=pattern("db_user"),
            sql_pattern=pattern("sql_pattern"),
            app_source=pattern("app_source"),
            error_code=col("error_code"),
            error_text=pattern("error_text"),
            only_errors=col("only_errors_on"),
            sql_text_output_length=col("sql_text_output_length"),
            min_mem_gb=LimitColumn(col("min_mem_gb_whole")),
            max_mem_gb=LimitColumn(col("max_mem_gb_whole")),
            min_duration_s=LimitColumn(col("min_duration_s_whole")),
            min_sql_text_length=col("min_sql_text_length"),
            operations=col("operations"),
            aggregate_by=col("aggregate_by"),
            pattern=col("time_pattern"),
            slice_seconds=col("slice_seconds"),
            order_by=col("order_by"),
            result_rows=col("result_rows"),
            literal=False,
            keep={token: col(f"keep_{token.lower()}") for token in DIMENSION_TOKENS},
            collapsed={name: col(f"{name}_collapsed") for name in (*COLLAPSIBLE, "conn_id")},
        )


# Dimensions whose collapsed value comes from the matching filter setting.
COLLAPSIBLE = {
    "host": "host",
    "statement_hash": "statement_hash",
    "operation": "operations",
    "app_user": "app_user",
    "db_user": "db_user",
    "app_source": "app_source",
}
# Limits: how many of the log's units one of the setting is, and whether it is a least value.
LIMIT_UNITS = {"min_mem_gb": (1 << 30, True), "max_mem_gb": (1 << 30, False), "min_duration_s": (1_000_000, True)}
PATTERN_SETTINGS = ("host", "statement_hash", "app_user", "db_user", "app_source", "error_text")


def prepare_settings(settings: DataFrame, prefix: str = "s_") -> DataFrame:
    """Derive, once per report row, what the rows of that report need.

    ``settings`` holds saved-settings columns with resolved ``begin_ts`` and
    ``end_ts`` plus ``utc_offset_seconds``.  Every column is kept under
    ``prefix``; added are prepared patterns, the per-dimension keep flags and
    collapsed labels, the time pattern or slice length, and the UTC shift.
    This work is done on the (small) settings table, not on every statement.
    """
    c = F.col
    out = [c(name).alias(prefix + name) for name in settings.columns]
    for name in PATTERN_SETTINGS:
        match_all, escaped = pattern_columns(c(name))
        out += [match_all.alias(f"{prefix}{name}_match_all"), escaped.alias(f"{prefix}{name}_escaped")]
    match_all, escaped = pattern_columns(c("sql_pattern"), upper=True)
    out += [match_all.alias(f"{prefix}sql_pattern_match_all"), escaped.alias(f"{prefix}sql_pattern_escaped")]
    for name, (unit, least) in LIMIT_UNITS.items():
        out.append(F.when(c(name) != -1, whole_limit(c(name), unit, least)).alias(f"{prefix}{name}_whole"))
    agg = c("aggregate_by")
    for token in DIMENSION_TOKENS:
        keep = (agg == "NONE") | agg.contains(token)
        out.append(keep.alias(f"{prefix}keep_{token.lower()}"))
    for name, setting in COLLAPSIBLE.items():
        label = F.when(c(setting) == "%", F.lit("any")).otherwise(c(setting))
        out.append(label.alias(f"{prefix}{name}_collapsed"))
    conn = F.when(c("conn_id") == -1, F.lit("any")).otherwise(c("conn_id").cast("string"))
    out.append(conn.alias(f"{prefix}conn_id_collapsed"))
    tab = c("time_aggregate_by")
    is_slice = tab.rlike(TIME_SLICE_RE) & ~tab.isin(*TIME_PRESETS)
    preset = F.lit(None).cast("string")
    for name, pat in TIME_PRESETS.items():
        preset = F.when(tab == name, F.lit(pat)).otherwise(preset)
    out.append(F.when(~is_slice, marked_pattern(F.coalesce(preset, tab))).alias(f"{prefix}time_pattern"))
    out.append(F.when(is_slice, F.substring(tab, 3, 2**31 - 1).try_cast("bigint")).alias(f"{prefix}slice_seconds"))
    shift = F.when(c("timezone") == "UTC", c("utc_offset_seconds")).otherwise(0).cast("bigint")
    out.append(shift.alias(f"{prefix}shift"))
    out.append((c("only_errors") != " ").alias(f"{prefix}only_errors_on"))
    return settings.select(*out)
