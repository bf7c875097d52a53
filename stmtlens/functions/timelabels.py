"""Time labels for the TIME dimension.

Labels are built from the zone-less timestamp's own text, so no session time
zone or daylight-saving rule can move them.  A pattern uses the report's
tokens ``YYYY MM DD HH24 MI SS DY``; any other character is copied.  ``TS<n>``
slices count n-second buckets from 2014-01-01 00:00:00.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stmtlens.spec import SLICE_ANCHOR, TIME_TOKENS, SpecError

# Upper-case English weekdays, Sunday first as Spark's dayofweek counts them.
WEEKDAYS = ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT")

# Token -> (1-based position, length) inside 'yyyy-MM-dd HH:mm:ss'.
_TOKEN_SLICES = {
    "YYYY": (1, 4),
    "MM": (6, 2),
    "DD": (9, 2),
    "HH24": (12, 2),
    "MI": (15, 2),
    "SS": (18, 2),
}


def timestamp_text(ts: Column) -> Column:
    """``'yyyy-MM-dd HH:mm:ss'`` of a zone-less timestamp, fraction dropped."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def weekday(ts: Column) -> Column:
    """Upper-case three-letter English weekday."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(ts.cast("date")))


def _token_value(text: Column, ts: Column, token: str) -> Column:
    if token == "DY":
        return weekday(ts)
    pos, length = _TOKEN_SLICES[token]
    return F.substring(text, pos, length)


def _tokenize(pattern: str) -> list[str]:
    parts: list[str] = []
    i = 0
    while i < len(pattern):
        token = next((t for t in TIME_TOKENS if pattern.startswith(t, i)), None)
        if token is None:
            if pattern[i].isalpha():
                raise SpecError(f"letter {pattern[i]!r} is not part of a time token in {pattern!r}")
            parts.append(pattern[i])
            i += 1
        else:
            parts.append(token)
            i += len(token)
    return parts


def time_label(ts: Column, pattern: str | Column, text: Column | None = None) -> Column:
    """Format ``ts`` by a time pattern in the report's tokens.

    A literal pattern is compiled into a concatenation of substrings.  A pattern
    held in a column (one per saved report) has its tokens marked from left to
    right first and is then filled in token by token.
    ``text`` may pass ``timestamp_text(ts)`` when it is already a column.
    """
    text = timestamp_text(ts) if text is None else text
    if isinstance(pattern, str) and pattern == "YYYY/MM/DD HH24:MI:SS":
        return F.translate(text, "-", "/")
    if isinstance(pattern, str):
        pieces = []
        for part in _tokenize(pattern):
            pieces.append(_token_value(text, ts, part) if part in TIME_TOKENS else F.lit(part))
        return F.concat(*pieces) if pieces else F.lit("")
    return filled_label(ts, marked_pattern(pattern), text)


def marked_pattern(pattern: Column) -> Column:
    """The pattern with a mark before each of its tokens, found from left to right."""
    return F.regexp_replace(pattern, "YYYY|HH24|MM|DD|MI|SS|DY", "\x01$0")


def filled_label(ts: Column, label: Column, text: Column) -> Column:
    """Format ``ts`` by a pattern of :func:`marked_pattern`."""
    for token in ("YYYY", "HH24", "MM", "DD", "MI", "SS", "DY"):
        label = F.replace(label, F.lit(f"\x01{token}"), _token_value(text, ts, token))
    return label


def slice_start(ts: Column, seconds: Column | int) -> Column:
    """Start of the ``seconds``-long slice holding ``ts``, counted from 2014-01-01.

    Whole seconds since the anchor (fraction dropped) are floored to a multiple
    of the slice length and added back to the anchor.
    """
    anchor = F.lit(SLICE_ANCHOR).cast("timestamp_ntz")
    n = F.lit(seconds) if isinstance(seconds, int) else seconds
    elapsed = F.timestamp_diff("SECOND", anchor, ts)
    return F.timestamp_add("SECOND", elapsed - F.pmod(elapsed, n.cast("bigint")), anchor)


def slice_label(ts: Column, seconds: Column | int) -> Column:
    """``'yyyy/MM/dd HH:mm:ss'`` of the slice start."""
    return F.translate(timestamp_text(slice_start(ts, seconds)), "-", "/")


def event_time(start_time: Column, shift_seconds: Column | int) -> Column:
    """Server time moved to UTC by one fixed offset (seconds east of UTC)."""
    if isinstance(shift_seconds, int):
        if shift_seconds == 0:
            return start_time
        shift_seconds = F.lit(shift_seconds)
    return F.timestamp_add("SECOND", -shift_seconds.cast("bigint"), start_time)


def micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less time, whatever the session's time zone."""
    minutes = (F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def from_micros(number: Column) -> Column:
    """The zone-less time that is so many microseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", number, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
