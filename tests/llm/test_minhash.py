"""MinHash near copies against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

WORDS = [f"w{i}" for i in range(300)]


def changed(text: str, pick: random.Random, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = pick.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(4)
    base = [" ".join(pick.choices(WORDS, k=k)) for k in (90, 60, 40, 120)]
    group = [changed(base[i % 4], pick, pick.randint(0, 9)) for i in range(160)]
    others = [" ".join(pick.choices(WORDS, k=pick.randint(1, 60))) for _ in range(30)]
    odd = [None, "", " \t\n", "one", "ONE", "Ünï one", base[0].upper(), base[0], " ".join(pick.choices(WORDS, k=20000))]
    return [(500 - i, text) for i, text in enumerate([*group, *others, *odd])]


def expected(texts: list[tuple[int, str | None]], percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts:
        words = [w.lower() for w in (text or "").encode().split()]
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if group[a] != group[b] and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("part", [1024, 8])
def test_groups_equal_those_of_all_pairs(spark, texts, monkeypatch, part):
    from stmtlens.llm import minhash

    monkeypatch.setattr(minhash, "PART", part)  # small parts deal a key's sets over many cells
    docs = spark.createDataFrame([(i, text, 1, "k") for i, text in texts], "doc_id long, text string, node int, keys string").repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash.near_duplicates(docs).collect()}
    assert found == expected(texts, 80)


def test_few_rows_null_ids_and_repeated_rows(spark):
    from stmtlens.llm.minhash import near_duplicates

    docs = spark.createDataFrame([(None, "a b c"), (None, "d e f"), (2, "A b c"), (2, "A b c"), (3, None), (None, None)], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert found == sorted([(None, 2, 2, False), (None, 2, None, True), (2, 2, 2, True), (2, 2, 2, True), (3, 0, 3, True), (None, 0, None, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_filters_never_turn_away_what_they_hold(spark):
    from stmtlens.llm.bloom import blocked_filters, may_contain

    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 20000)
    keys = spark.createDataFrame([(int(h) % 3, int(h)) for h in hashes[:5000]], "shard int, hash long")
    for most, false_hits in ((1 << 20, 0.01), (1 << 12, 0.9)):
        filters = blocked_filters(keys, most)
        assert sum(f.nbytes for f in filters.values()) <= most
        for shard, blocks in filters.items():
            of = hashes % 3 == shard
            assert may_contain(blocks, hashes[:5000][of[:5000]].view(np.uint64)).all()
            assert may_contain(blocks, hashes[5000:][of[5000:]].view(np.uint64)).mean() < false_hits
    assert blocked_filters(keys.limit(0)) == {}
