"""Repair the structure of conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Each turn is kept (K), deleted (D) or given the other role (R), and empty
turns may be inserted (I). What a turn costs from each state to each other is a small matrix in
min-plus algebra. Equal turns that follow one another are a run: its costs come from the
matrix's powers to 1, 2, 4 ..., which are cached, and so are the edits that a stretch of
such a length leads to.

The edits are worked out from one symbol for each turn; texts don't take part. They are then
read along with the turns, one after another, so no conversation's texts are gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: The states are: nothing yet, after a system turn, after a user's, after an assistant's.
_STATES = range(4)
_NEXT = (2, 2, 3, 2)
_ACCEPTS = {"s": ((0, 1),), "u": ((0, 2), (1, 2), (3, 2)), "a": ((2, 3),)}
_NEVER = 1 << 60
_LEGAL = {"su", "ua", "au"}

Vector = tuple[int, ...]


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of what may be done with a turn, the letters in order.

    A symbol is a role's first letter and x for a turn that must go, t for a truncated one, or a dot.
    """
    role, fault = symbol
    found = [("D", DELETE, state)]
    if fault != "x":
        more = TRUNCATED if fault == "t" else 0
        found += [("K", KEEP + more, to) for at, to in _ACCEPTS.get(role, ()) if at == state]
        found.append(("R", REROLE + more, _NEXT[state]))
    return found


def _with_inserts(costs: Vector) -> Vector:
    """The least costs from each state on if turns may be inserted first."""
    for _ in range(2):  # a third would lead back to where the first led
        costs = tuple(min(costs[s], INSERT + costs[_NEXT[s]]) for s in _STATES)
    return costs


#: What is still to pay after the last turn.
END = _with_inserts((0, _NEVER, _NEVER, 0))


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple[Vector, ...]:
    """Least costs from each state to each other over 2 ** k equal turns."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in _STATES) for b in _STATES) for a in _STATES)
    to = [_with_inserts(tuple(min([c for _, c, end in _edits(symbol, s) if end == b], default=_NEVER) for s in _STATES)) for b in _STATES]
    return tuple(zip(*to, strict=True))


@lru_cache(maxsize=1 << 16)
def _before(symbol: str, k: int, ahead: Vector) -> Vector:
    """Costs from each state before 2 ** k equal turns on, given those after them."""
    return tuple(min(row[b] + ahead[b] for b in _STATES) for row in _power(symbol, k))


def _relative(costs: Vector) -> Vector:
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1 << 16)
def _unrolled(symbol: str, k: int, state: int, ahead: Vector) -> tuple[str, int]:
    """The first in order of the cheapest edits of 2 ** k equal turns, and the state they lead to."""
    if k:
        first, state = _unrolled(symbol, k - 1, state, _relative(_before(symbol, k - 1, ahead)))
        second, state = _unrolled(symbol, k - 1, state, ahead)
        return first + second, state
    costs, letters = _before(symbol, 0, ahead), ""
    while True:
        options = [*_edits(symbol, state), ("I", INSERT, -1)]
        for letter, cost, end in sorted(options):
            if cost + (costs[_NEXT[state]] if letter == "I" else ahead[end]) == costs[state]:
                break
        letters += letter
        if letter != "I":
            return letters, end
        state = _NEXT[state]


def cheapest_edits(symbols: list[str]) -> tuple[int, str]:
    """The least cost of a repair and its edits in order; of equally cheap ones, the first in order."""
    pieces = []
    for symbol, run in groupby(symbols):
        n = sum(1 for _ in run)
        pieces += [(symbol, k) for k in range(n.bit_length()) if n >> k & 1]
    ahead, after = END, []
    for symbol, k in reversed(pieces):
        after.append(ahead)
        ahead = _before(symbol, k, ahead)
    state, edits = 0, []
    for (symbol, k), costs in zip(pieces, reversed(after), strict=True):
        letters, state = _unrolled(symbol, k, state, _relative(costs))
        edits.append(letters)
    edits.append("I" * (END[state] // INSERT))
    return ahead[0], "".join(edits)


def _ordered(turns: DataFrame, *columns: Column | str) -> DataFrame:
    """Each conversation in one task, by turn; turns with the same number by role and text digest."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *columns, F.col("turn").asc_nulls_first(), "role", "one", "two")


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    named = turns.select(turns[conversation].alias("conv_id"), turns[turn].cast("long").alias("turn"), turns[role].cast("string").alias("role"), turns[text].cast("string").alias("text"))
    return named.withColumns({"one": F.xxhash64("role", "text"), "two": F.xxhash64("text", "role", F.lit(1))})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 4096) -> Iterator[pa.RecordBatch]:
    kept: list[tuple] = []
    for row in rows:
        kept.append(row)
        if len(kept) == most:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*kept, strict=True), schema, strict=True)], schema=schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*kept, strict=True), schema, strict=True)], schema=schema)


def _judged(conversation: object, rows: Iterator[tuple]) -> tuple:
    """A conversation's faults, and the edits that repair it."""
    seen, numbers, symbols, low, high = set(), 0, [], None, None
    counts, illegal, before = {"x": 0, "d": 0, "t": 0, ".": 0}, 0, ""
    for _, turn, initial, fault, one, two in rows:
        if turn is not None and turn != high:
            numbers, low, high = numbers + 1, turn if low is None else low, turn
        fault = "d" if fault != "x" and (one, two) in seen else fault
        seen.add((one, two))
        counts[fault] += 1
        symbols.append(initial + ("x" if fault == "d" else fault))
        illegal += bool(before) and before + initial not in _LEGAL
        before = initial
    cost, audit = cheapest_edits(symbols)
    return conversation, high - low + 1 - numbers if numbers else 0, counts["x"], counts["d"], counts["t"], illegal, cost, audit


def audit(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """A row for each conversation with its faults, and the cheapest edits that repair it.

    conv_id; gaps, the turn numbers missing between the first and the last; blank, duplicate
    and truncated, the turns whose first fault is to have no text, to repeat an earlier one, or
    not to end with a full stop, exclamation or question mark; illegal, neighbours whose roles don't follow
    one another; cost; and audit, a letter for each edit: Keep, Rerole, Delete, Insert.

    A turn without a number comes first. A null text is blank; a null or unknown role can only be deleted or changed.
    Repeated rows are repeated turns. Rows without a conversation are one conversation. Other columns are
    ignored. An empty table gives no rows.
    """
    named = _turns(turns, conversation_column, turn_column, role_column, text_column)
    shown = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+\z", "")
    fault = F.when(shown == "", "x").when(F.right(shown, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    kind = named.schema["conv_id"].dataType.simpleString()
    narrow = _ordered(named.select("conv_id", "turn", initial.alias("initial"), fault.alias("fault"), "one", "two", "role")).drop("role")
    schema = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    arrow = pa.schema([("conv_id", _arrow_type(named, "conv_id")), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
    return narrow.mapInArrow(lambda batches: _batches((_judged(conv, rows) for conv, rows in groupby(_rows(batches), itemgetter(0))), arrow), schema)


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def _edited(conversation: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of a conversation, whose first row holds the edits, with what was done to each."""
    letters, place, before = iter(next(rows)[-1] or ""), 0, ""

    def turn(letter: str, role: str | None, text: str | None) -> tuple:
        nonlocal place, before
        if letter in "IR":
            role = "assistant" if before == "u" else "user"
        if letter != "D":
            before = role[0]
        place += 1
        return conversation, place, letter, role, text

    for _, role, text, _ in rows:
        while (letter := next(letters)) == "I":
            yield turn(letter, None, "")
        yield turn(letter, role, text)
    for letter in letters:
        yield turn(letter, None, "")


def repaired(turns: DataFrame, audits: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The turns with their edits applied: conv_id, place (from 1), edit, role and text.

    `audits` is what :func:`audit` returned for the same turns. Deleted turns stay in the table as they
    were, marked D; leave them out for the sound conversation. An empty table gives no rows.
    """
    named = _turns(turns, conversation_column, turn_column, role_column, text_column).withColumns({"audit": F.lit(None).cast("string"), "given": F.lit(1)})
    heads = audits.select("conv_id", "audit").withColumn("given", F.lit(0))
    ordered = _ordered(named.unionByName(heads, allowMissingColumns=True), "given").select("conv_id", "role", "text", "audit")
    arrow = pa.schema([("conv_id", _arrow_type(named, "conv_id")), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((turn for conv, rows in groupby(_rows(batches), itemgetter(0)) for turn in _edited(conv, rows)), arrow)

    return ordered.mapInArrow(run, f"conv_id {named.schema['conv_id'].dataType.simpleString()}, place long, edit string, role string, text string")
