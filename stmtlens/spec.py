"""Report settings: the parameter object, its grammar and its validation.

A report is described by one frozen :class:`ReportSpec`.  Every setting of the
expensive-statement report is a field; ``None`` stands for "off" where the saved
settings use ``-1``.  The same grammar is available as Spark column expressions
in :mod:`stmtlens.functions.settings` so that a whole table of saved settings can
be checked and resolved on the cluster.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re
from dataclasses import dataclass

# Operations counted by the ``TOTAL`` setting: one total value per statement.
TOTAL_OPERATIONS = (
    "AGGREGATED_EXECUTION",
    "CALL",
    "EXECUTE",
    "EXECUTE_DDL",
    "INSERT",
    "UPDATE",
    "DELETE",
)

# The ten grouping dimensions, in report order, with their output columns.
DIMENSIONS = (
    ("TIME", "start_time"),
    ("HOST", "host"),
    ("HASH", "statement_hash"),
    ("CONN_ID", "conn_id"),
    ("OPERATION", "operation"),
    ("APP_USER", "app_user"),
    ("DB_USER", "db_user"),
    ("SOURCE", "app_source"),
    ("ERROR", "error"),
    ("BINDS", "bind_values"),
)
DIMENSION_TOKENS = tuple(token for token, _ in DIMENSIONS)
DIMENSION_COLUMNS = tuple(column for _, column in DIMENSIONS)

# Ranking keys accepted by ``order_by``.
ORDER_KEYS = ("TIME", "DURATION", "MEMORY", "CPU", "EXECUTIONS", "LENGTH")

# Time-label presets and the time pattern each one stands for.
TIME_PRESETS = {
    "NONE": "YYYY/MM/DD HH24:MI:SS",
    "HOUR": "YYYY/MM/DD HH24",
    "DAY": "YYYY/MM/DD (DY)",
    "HOUR_OF_DAY": "HH24",
}

# Tokens of a time pattern; every other character is copied as it is.
TIME_TOKENS = ("YYYY", "HH24", "MM", "DD", "MI", "SS", "DY")

# Units of relative window bounds, in seconds; M is minutes, not months.
UNIT_SECONDS = {"S": 1, "M": 60, "H": 3600, "D": 86400, "W": 604800}

# Open window bounds.
MIN_BOUND = "1000/01/01 00:00:00"
MAX_BOUND = "9999/12/31 00:00:00"

# Time slices (TS<n>) are counted from this instant.
SLICE_ANCHOR = "2014-01-01 00:00:00"

# Garbage limits: CPU and memory at 10^6 GiB of microseconds/bytes, records at 10^11.
CPU_LIMIT = 1073741824000000
MEMORY_LIMIT = 1073741824000000
RECORDS_LIMIT = 100000000000

# Number of leading SQL-text characters that searches and comparisons look at.
SQL_PREFIX_LENGTH = 5000
# Output length used when sql_text_output_length is -1.
SQL_TEXT_UNLIMITED = 9999

# Grammar of the saved settings, as anchored regular expressions that Python's
# ``re`` and Java's ``java.util.regex`` read the same way.
LITERAL_TIME_RE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?![\s\S])"
NOW_RELATIVE_RE = r"^C-[SMHDW][0-9]+(?![\s\S])"
END_ANCHORED_RE = r"^E-[SMHDW][0-9]+(?![\s\S])"
BEGIN_ANCHORED_RE = r"^B\+[SMHDW][0-9]+(?![\s\S])"
AGGREGATE_BY_RE = (
    r"^(NONE|(TIME|HOST|HASH|CONN_ID|OPERATION|APP_USER|DB_USER|SOURCE|ERROR|BINDS)"
    r"(,(TIME|HOST|HASH|CONN_ID|OPERATION|APP_USER|DB_USER|SOURCE|ERROR|BINDS))*)?(?![\s\S])"
)
TIME_SLICE_RE = r"^TS0*[1-9][0-9]*(?![\s\S])"
# A custom time pattern: every letter belongs to a token; other characters are literal.
# Letters are those of any alphabet, which only Java's expressions can name.
TIME_PATTERN_RE = r"^(YYYY|HH24|MM|DD|MI|SS|DY|[^\p{L}])*(?![\s\S])"


# Longer shifts lead beyond what a timestamp of 64 bits in microseconds can hold.
MAX_SHIFT_SECONDS = 9_000_000_000_000


class SpecError(ValueError):
    """Raised for settings that do not fit the report's grammar."""


def parse_literal_time(text: str) -> dt.datetime:
    """Parse a ``YYYY/MM/DD HH24:MI:SS`` bound; impossible dates raise."""
    if not re.match(LITERAL_TIME_RE, text):
        raise SpecError(f"not a 'YYYY/MM/DD HH24:MI:SS' time: {text!r}")
    try:
        return dt.datetime.strptime(text, "%Y/%m/%d %H:%M:%S")
    except ValueError as exc:
        raise SpecError(f"impossible time {text!r}") from exc


def _moved(start: dt.datetime, text: str, sign: int) -> dt.datetime:
    """``start`` moved by the ``<u><n>`` of a bound; at most to the first or last instant there is."""
    seconds = UNIT_SECONDS[text[2]] * int(text[3:])
    if seconds > MAX_SHIFT_SECONDS:
        raise SpecError(f"no timestamp is as far away as {text!r}")
    try:
        return start + sign * dt.timedelta(seconds=seconds)
    except OverflowError:
        return dt.datetime.max if sign > 0 else dt.datetime.min


def resolve_window(begin_time: str, end_time: str, now: dt.datetime | None) -> tuple[dt.datetime, dt.datetime]:
    """Turn the two bound settings into two zone-less instants.

    ``C`` is ``now``; ``C-<u><n>`` is ``now`` minus n units; ``E-<u><n>`` is the
    literal end minus n units; ``B+<u><n>`` is the literal begin plus n units;
    ``MIN`` and ``MAX`` are the open bounds.  ``now`` is captured once, so both
    bounds see the same clock.
    """

    def needs_now() -> dt.datetime:
        if now is None:
            raise SpecError("a bound relative to now (C) needs a 'now'")
        return now

    def plain(text: str, open_word: str, open_value: str) -> dt.datetime | None:
        if text == "C":
            return needs_now()
        if re.match(NOW_RELATIVE_RE, text):
            return _moved(needs_now(), text, -1)
        if text == open_word:
            return parse_literal_time(open_value)
        if re.match(LITERAL_TIME_RE, text):
            return parse_literal_time(text)
        return None

    begin = plain(begin_time, "MIN", MIN_BOUND)
    end = plain(end_time, "MAX", MAX_BOUND)
    if begin is None and re.match(END_ANCHORED_RE, begin_time):
        if not re.match(LITERAL_TIME_RE, end_time):
            raise SpecError("E- needs a literal end_time")
        begin = _moved(parse_literal_time(end_time), begin_time, -1)
    if end is None and re.match(BEGIN_ANCHORED_RE, end_time):
        if not re.match(LITERAL_TIME_RE, begin_time):
            raise SpecError("B+ needs a literal begin_time")
        end = _moved(parse_literal_time(begin_time), end_time, 1)
    if begin is None:
        raise SpecError(f"unknown begin_time {begin_time!r}")
    if end is None:
        raise SpecError(f"unknown end_time {end_time!r}")
    return begin, end


def last_days_window(now: dt.datetime, days: int = 2) -> tuple[dt.datetime, dt.datetime]:
    """Midnight ``days`` days before ``now`` up to midnight of ``now``'s day."""
    midnight = dt.datetime.combine(now.date(), dt.time())
    return midnight - dt.timedelta(days=days), midnight


def time_pattern(time_aggregate_by: str) -> str | None:
    """The time pattern for a setting, or ``None`` for a ``TS<n>`` slice."""
    if time_aggregate_by in TIME_PRESETS:
        return TIME_PRESETS[time_aggregate_by]
    if re.match(TIME_SLICE_RE, time_aggregate_by):
        return None
    if not any(c.isalpha() for c in re.sub("YYYY|HH24|MM|DD|MI|SS|DY", "", time_aggregate_by)):
        return time_aggregate_by
    raise SpecError(f"unknown time_aggregate_by {time_aggregate_by!r}")


@dataclass(frozen=True)
class ReportSpec:
    """All settings of one expensive-statement report.

    The defaults are the shipped settings: the last two days, every filter open,
    ``TOTAL`` operations, all ten dimensions kept, ranked by SQL text length.
    When ``begin_time`` and ``end_time`` are both ``None`` the window is
    midnight ``days`` days before ``now`` up to midnight of ``now``'s day.
    """

    begin_time: str | None = None
    end_time: str | None = None
    timezone: str = "SERVER"
    host: str = "%"
    conn_id: int | None = None
    statement_hash: str = "%"
    app_user: str = "%"
    db_user: str = "%"
    sql_pattern: str = "%"
    app_source: str = "%"
    error_code: int | None = None
    error_text: str = "%"
    only_errors: bool = False
    sql_text_output_length: int | None = 40
    min_mem_gb: float | None = None
    max_mem_gb: float | None = None
    min_duration_s: float | None = None
    min_sql_text_length: float | None = None
    operations: str = "TOTAL"
    aggregate_by: str = "NONE"
    time_aggregate_by: str = "NONE"
    order_by: str = "LENGTH"
    result_rows: int | None = None
    now: dt.datetime | None = None
    utc_offset_seconds: int = 0
    days: int = 2
    row_num: bool = False

    def __post_init__(self) -> None:
        if self.timezone not in ("SERVER", "UTC"):
            raise SpecError(f"timezone must be SERVER or UTC, not {self.timezone!r}")
        if self.order_by not in ORDER_KEYS:
            raise SpecError(f"unknown order_by {self.order_by!r}")
        if not re.match(AGGREGATE_BY_RE, self.aggregate_by):
            raise SpecError(f"unknown aggregate_by {self.aggregate_by!r}")
        time_pattern(self.time_aggregate_by)
        if (self.begin_time is None) != (self.end_time is None):
            raise SpecError("give both begin_time and end_time, or neither")
        if self.begin_time is None and self.now is None:
            raise SpecError("the default window needs a 'now'")
        if self.result_rows is not None and self.result_rows < 0:
            raise SpecError("result_rows must be at least 0")
        self.window()

    def replace(self, **changes) -> ReportSpec:
        return dataclasses.replace(self, **changes)

    def window(self) -> tuple[dt.datetime, dt.datetime]:
        """The resolved ``(begin, end)`` window, inclusive at both ends."""
        if self.begin_time is None:
            return last_days_window(self.now, self.days)
        return resolve_window(self.begin_time, self.end_time, self.now)

    def keeps(self, token: str) -> bool:
        """Whether the dimension ``token`` keeps its value (is grouped by)."""
        return self.aggregate_by == "NONE" or token in self.aggregate_by

    @property
    def utc_shift_seconds(self) -> int:
        """Seconds subtracted from server time to get the reported time."""
        return self.utc_offset_seconds if self.timezone == "UTC" else 0

    @classmethod
    def from_settings(cls, row: dict, now: dt.datetime | None = None, utc_offset_seconds: int = 0) -> ReportSpec:
        """Build a spec from one saved-settings row (``-1`` and ``' '`` meaning off)."""

        def off(value):
            return None if value is None or value == -1 else value

        return cls(
            begin_time=row["begin_time"],
            end_time=row["end_time"],
            timezone=row["timezone"],
            host=row["host"],
            conn_id=off(row["conn_id"]),
            statement_hash=row["statement_hash"],
            app_user=row["app_user"],
            db_user=row["db_user"],
            sql_pattern=row["sql_pattern"],
            app_source=row["app_source"],
            error_code=off(row["error_code"]),
            error_text=row["error_text"],
            only_errors=row["only_errors"] != " ",
            sql_text_output_length=off(row["sql_text_output_length"]),
            min_mem_gb=off(row["min_mem_gb"]),
            max_mem_gb=off(row["max_mem_gb"]),
            min_duration_s=off(row["min_duration_s"]),
            min_sql_text_length=off(row["min_sql_text_length"]),
            operations=row["operations"],
            aggregate_by=row["aggregate_by"],
            time_aggregate_by=row["time_aggregate_by"],
            order_by=row["order_by"],
            result_rows=off(row["result_rows"]),
            now=now,
            utc_offset_seconds=utc_offset_seconds,
        )
