"""Conversation repair against a search over all edits, on made-up conversations."""

from __future__ import annotations

import heapq
import random

from stmtlens.llm.turn_repair import audit, cheapest_edits, repaired

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def searched(symbols: list[str]) -> tuple[int, str]:
    """The cheapest edits, and of these the first in order, by trying the cheapest beginnings first."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(symbols) and last in ("", "a"):
            return cost, edits
        heapq.heappush(heap, (cost + 5, edits + "I", i, NEXT[last]))
        if i < len(symbols):
            role, fault = symbols[i]
            more = 5 * (fault == "t")
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last))
            if fault != "x":
                if role == NEXT[last] or role == "s" and not last:
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, role))
                heapq.heappush(heap, (cost + more + 1, edits + "R", i + 1, NEXT[last]))


def test_edits_are_the_first_of_the_cheapest():
    pick = random.Random(2)
    for _ in range(3000):
        symbols = [pick.choice("sua-") + pick.choice("..xt") for _ in range(pick.randint(0, 5))]
        symbols = [s for s in symbols for _ in range(pick.choice([1, 1, 2, 3, 9]))]
        assert cheapest_edits(symbols) == searched(symbols), symbols


def test_long_runs():
    for n in (1000, 1001):
        assert cheapest_edits(["u."] * n) == searched(["u."] * n)


def test_faults_and_repaired_turns(spark):
    first = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because.")]
    second = [(2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", " \n"), (2, None, None, "What")]
    rows = [*first, *second, (3, None, "user", None), (4, 7, "assistant", "Yes."), (None, 0, "user", "No.")]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn long, role string, text string, audit string, place int")
    audits = audit(turns)
    assert {r["conv_id"]: tuple(r)[1:] for r in audits.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 8, "DDDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    found = repaired(turns, audits)
    assert found.where("edit <> 'D'").select("role", "text").orderBy("place").collect() == [r[2:] for r in first]
    assert found.count() == len(rows)
    empty = turns.limit(0)
    assert audit(empty).count() == repaired(empty, audit(empty)).count() == 0


def test_other_roles_and_inserted_turns(spark):
    pairs = [(1, i, "user" if i % 2 == 0 or i == 5 else "assistant", f"Turn {i}.") for i in range(8)]
    missing = [(2, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(1, 2)]
    turns = spark.createDataFrame([*pairs, *missing], "conv_id long, turn long, role string, text string")
    rows = repaired(turns, audit(turns)).where("conv_id = 1").orderBy("place").collect()
    assert "".join(r["edit"] for r in rows) == "KKKKKRKK"
    assert [r["role"] for r in rows] == ["user", "assistant"] * 4
