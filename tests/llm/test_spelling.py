"""Spelling variants against a comparison of all words, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) - len(short) == 1 and any(long_[:i] + long_[i + 1 :] == short for i in range(len(long_)))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(9)
    words = ["".join(pick.choices("abé", k=pick.randint(4, 8))) for _ in range(150)] + ["ÉTÉSA", "étésa", "x" * 90, "x" * 91, "x" * 90 + "y"]
    lines = [pick.choice([" ", "-", "7", "\n", "漢"]).join(pick.choices(words, weights=range(1, len(words) + 1), k=200)) for _ in range(20)]
    return [*lines, None, "", "7", lines[0]]


def test_variants_equal_those_of_all_pairs(spark, texts):
    from stmtlens.llm.spelling import spelling_variants

    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}
    expected = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        expected[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    assert len({r for _, r, *_ in expected.values()}) < len(expected)
    docs = spark.createDataFrame([(text, "w", 1) for text in texts], "text string, word string, n int").repartition(3)
    assert {r["word"]: tuple(r)[1:] for r in spelling_variants(docs).collect()} == expected
    assert spelling_variants(docs.limit(0)).count() == 0


def test_a_full_filter_only_costs_time(spark, texts):
    from stmtlens.llm.spelling import near_words, vocabulary

    words = vocabulary(spark.createDataFrame([(text,) for text in texts], "text string"))
    assert sorted(near_words(words, most=64).collect()) == sorted(near_words(words).collect())
