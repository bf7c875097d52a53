"""Grouping by the chosen dimensions and the report's measures.

Each of the ten dimensions either keeps its value or collapses to a constant
(``any``, or the filter text), so a single ``groupBy`` covers every
``aggregate_by`` setting; ``NONE`` still groups, by all ten.  Sums are exact
(decimal(38,0)) and stay unrounded until after ranking; the report values are
derived from them afterwards, cut toward zero to two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtlens.functions.decimals import cut2_sql, truncated_int_sql
from stmtlens.functions.guards import clean_cpu_sql, clean_memory_sql, clean_records_sql
from stmtlens.functions.settings import SettingColumns
from stmtlens.functions.text import abbreviate_sql, error_label, sql_prefix, uniform_or_various
from stmtlens.functions.timelabels import event_time, filled_label, slice_label, time_label, timestamp_text
from stmtlens.spec import DIMENSION_COLUMNS

SUM_TYPE = "decimal(38,0)"
GIB = 1073741824

# Aggregates over enriched statement rows: exact sums that stay unrounded
# until after ranking.  Written as SQL so each is one expression to build.
SUMS_SQL = {
    "executions": "count(1)",
    "sum_duration": f"sum(CAST(duration_microsec AS {SUM_TYPE}))",
    "sum_cpu": f"sum(CAST({clean_cpu_sql('cpu_time')} AS {SUM_TYPE}))",
    "sum_server": f"sum(CAST(server_duration AS {SUM_TYPE}))",
    "sum_lock": f"sum(CAST(lock_wait_duration AS {SUM_TYPE}))",
    "sum_records": f"sum(CAST({clean_records_sql('records')} AS {SUM_TYPE}))",
    "sum_memory": f"sum(CAST({clean_memory_sql('memory_size')} AS {SUM_TYPE}))",
    "avg_len": "avg(sql_len)",
    "sum_len": "sum(sql_len)",
    "count_len": "count(sql_len)",
    "min_text": "min(sql_prefix)",
    "max_text": "max(sql_prefix)",
    "min_locations": "min(location_statistics)",
    "max_locations": "max(location_statistics)",
}


def _exact_sum(column: str) -> str:
    """SQL for the exact sum of a bigint column, added up as two halves of 32 bits:
    that is much faster than decimals where each row counts in many reports."""
    return f"CAST(CAST(sum(shiftright({column}, 32)) AS {SUM_TYPE}) * 4294967296 + sum({column} & 4294967295) AS {SUM_TYPE})"


# The same aggregates over rows of :func:`with_clean_values` that carry ids of their
# texts (see ``stmtlens.plans.batch``): min and max of fixed-width ids keep a hash
# aggregate, and equal ids mean equal texts.
ID_SUMS_SQL = {
    "executions": "count(1)",
    "sum_duration": _exact_sum("duration_microsec"),
    "sum_cpu": _exact_sum("_cpu"),
    "sum_server": _exact_sum("server_duration"),
    "sum_lock": _exact_sum("lock_wait_duration"),
    "sum_records": _exact_sum("_records"),
    "sum_memory": _exact_sum("_memory"),
    "avg_len": "CAST(sum(sql_len) AS double) / nullif(count(sql_len), 0)",
    "sum_len": "sum(sql_len)",
    "count_len": "count(sql_len)",
    "min_text_id": "min(_text_id)",
    "max_text_id": "max(_text_id)",
    "min_locations_id": "min(_locations_id)",
    "max_locations_id": "max(_locations_id)",
}

# Report values derived from the sums, cut toward zero to two places.
MEASURES_SQL = {
    "elapsed_ms": cut2_sql("sum_duration", "1000"),
    "cpu_ms": cut2_sql("sum_cpu", "1000"),
    "ela_per_exec_ms": cut2_sql("sum_duration", "executions * 1000"),
    "srv_per_exec_ms": cut2_sql("sum_server", "executions * 1000"),
    "rec_per_exec": cut2_sql("sum_records", "executions"),
    "lock_per_exec_ms": cut2_sql("sum_lock", "executions * 1000"),
    "cpu_per_exec_ms": cut2_sql("sum_cpu", "executions * 1000"),
    "mem_used_gb": cut2_sql("sum_memory", str(GIB)),
    "mem_per_exec_gb": cut2_sql("sum_memory", f"executions * {GIB}"),
    "sql_len": truncated_int_sql("sum_len", "count_len"),
}


def keeps(s: SettingColumns, token: str) -> Column | bool:
    """Whether the dimension ``token`` keeps its value (a Column for saved reports)."""
    if s.keep is not None:
        return s.keep[token]
    if isinstance(s.aggregate_by, str):
        return s.aggregate_by == "NONE" or token in s.aggregate_by
    return (s.aggregate_by == "NONE") | s.aggregate_by.contains(token)


def _filter_text(setting: Column | str) -> Column:
    if isinstance(setting, str):
        return F.lit("any" if setting == "%" else setting)
    return F.when(setting == "%", F.lit("any")).otherwise(setting)


def with_report_time(rows: DataFrame, s: SettingColumns) -> DataFrame:
    """Add the report time (server time moved by the UTC shift) and its text,
    once per row, for the TIME labels to read."""
    timed = rows.withColumn("_report_time", event_time(F.col("start_time"), s.shift))
    text, kept = timestamp_text(F.col("_report_time")), keeps(s, "TIME")
    return timed.withColumn("_report_text", text if isinstance(kept, bool) else F.when(kept, text))


def report_time_label(s: SettingColumns) -> Column:
    """The TIME value: the report time formatted by the pattern, or its slice.

    Reads the columns added by :func:`with_report_time`.
    """
    ts, text = F.col("_report_time"), F.col("_report_text")
    if s.literal:
        if s.slice_seconds is not None:
            return slice_label(ts, s.slice_seconds)
        return time_label(ts, s.pattern, text)
    return F.when(s.slice_seconds.isNotNull(), slice_label(ts, s.slice_seconds)).otherwise(
        filled_label(ts, s.pattern, text)
    )


DIMENSION_OF = dict(
    start_time="TIME",
    host="HOST",
    statement_hash="HASH",
    conn_id="CONN_ID",
    operation="OPERATION",
    app_user="APP_USER",
    db_user="DB_USER",
    app_source="SOURCE",
    error="ERROR",
    bind_values="BINDS",
)


def _collapsed(s: SettingColumns) -> dict[str, Column]:
    """What each dimension shows where it is collapsed."""
    constant = {"start_time": F.lit("any"), "error": F.lit("any"), "bind_values": F.lit("any")}
    if s.collapsed is not None:
        return {**constant, **s.collapsed}
    return {
        **constant,
        "host": _filter_text(s.host),
        "statement_hash": _filter_text(s.statement_hash),
        "conn_id": F.when(s.conn_id == -1, F.lit("any")).otherwise(s.conn_id.cast("string")),
        "operation": _filter_text(s.operations),
        "app_user": _filter_text(s.app_user),
        "db_user": _filter_text(s.db_user),
        "app_source": _filter_text(s.app_source),
    }


def dimension_columns(s: SettingColumns, labelled: bool = True) -> list[tuple[str, Column, bool]]:
    """The ten dimensions as ``(name, column, constant)``, kept or collapsed.

    For a single report a collapsed dimension is a constant, which is added
    after the aggregation instead of being shuffled with every row. For saved
    reports one is NULL until then unless ``labelled``.
    """
    kept = {
        "start_time": report_time_label(s),
        "host": F.col("host"),
        "statement_hash": F.col("statement_hash"),
        "conn_id": F.col("connection_id").cast("string"),
        "operation": F.col("operation"),
        "app_user": F.col("app_user"),
        "db_user": F.col("db_user"),
        "app_source": F.col("application_source"),
        "error": error_label(F.col("error_code"), F.col("error_text")),
        "bind_values": F.col("parameters"),
    }
    collapsed = _collapsed(s)
    out = []
    for name in DIMENSION_COLUMNS:
        keep = keeps(s, DIMENSION_OF[name])
        if isinstance(keep, bool):
            out.append((name, kept[name] if keep else collapsed[name], not keep))
        else:
            value = F.when(keep, kept[name])
            out.append((name, value.otherwise(collapsed[name]) if labelled else value, False))
    return out


def narrow_statements(statements: DataFrame) -> DataFrame:
    """Keep what the report needs and cut the SQL text to its first 5,000
    characters, keeping the full length, before anything is shuffled."""
    text = F.col("statement_string")
    return statements.select(
        *[c for c in statements.columns if c != "statement_string"],
        sql_prefix(text).alias("sql_prefix"),
        F.length(text).alias("sql_len"),
    )


def with_clean_values(rows: DataFrame) -> DataFrame:
    """Add the guarded metrics ``_cpu``, ``_records`` and ``_memory``."""
    guarded = {"_cpu": clean_cpu_sql("cpu_time"), "_records": clean_records_sql("records"), "_memory": clean_memory_sql("memory_size")}
    return rows.withColumns({name: F.expr(sql).cast("bigint") for name, sql in guarded.items()})


def aggregate_statements(
    enriched: DataFrame,
    s: SettingColumns,
    keys: list[Column] | None = None,
    sums: dict[str, str] = SUMS_SQL,
    settings: DataFrame | None = None,
) -> DataFrame:
    """Group enriched statement rows by the dimensions and sum the measures.

    ``enriched`` holds narrowed statement rows with ``server_duration`` and
    ``location_statistics``.  ``keys`` are extra grouping columns (a report id
    when many reports run at once).  ``sums`` names the aggregates:
    :data:`SUMS_SQL`, or :data:`ID_SUMS_SQL` for rows that carry text ids.
    ``settings`` holds what the groups need of each report besides its id,
    ``report_id``; it is joined to them instead of moving with every row.
    Groups whose unrounded average text length is below
    ``min_sql_text_length`` are dropped here, before ranking.
    """
    keys = keys or []
    if keeps(s, "TIME") is not False:
        enriched = with_report_time(enriched, s)
    dims = dimension_columns(s, labelled=settings is None)
    group_by = [*keys, *[c.alias(n) for n, c, const in dims if not const]]
    if not group_by:
        # A grouping key keeps "no rows in, no rows out"; a global aggregate
        # would return one row of zeros for an empty selection.
        group_by = [F.lit(1).alias("_all")]
    grouped = enriched.groupBy(*group_by).agg(*[F.expr(sql).alias(name) for name, sql in sums.items()])
    if settings is not None:
        labels = _collapsed(s)
        grouped = grouped.join(settings, "report_id").withColumns(
            {n: F.when(keeps(s, DIMENSION_OF[n]), F.col(n)).otherwise(labels[n]) for n in DIMENSION_COLUMNS}
        )
    constants = [c.alias(n) for n, c, const in dims if const]
    if constants:
        grouped = grouped.select(*[c for c in grouped.columns if c != "_all"], *constants)
    return grouped.where((s.min_sql_text_length == -1) | (F.col("avg_len") >= s.min_sql_text_length))


def with_values(grouped: DataFrame) -> DataFrame:
    """Derive the report's numbers from the exact sums."""
    return grouped.select("*", *[F.expr(sql).alias(name) for name, sql in MEASURES_SQL.items()])


def with_texts(grouped: DataFrame, s: SettingColumns, common: Column, locations: Column) -> DataFrame:
    """Add the group's common (or 'various') SQL text, in full and abbreviated, and location summary."""
    representative = F.ltrim(common)
    return grouped.select(
        "*",
        representative.alias("representative_sql"),
        abbreviate_sql(representative, s.sql_text_output_length).alias("sql_text"),
        locations.alias("location_statistics"),
    )


def with_measures(grouped: DataFrame, s: SettingColumns) -> DataFrame:
    """Derive the report's values from the exact sums and the least and greatest texts."""
    common = uniform_or_various(F.col("min_text"), F.col("max_text"))
    return with_texts(with_values(grouped), s, common, uniform_or_various(F.col("min_locations"), F.col("max_locations")))
