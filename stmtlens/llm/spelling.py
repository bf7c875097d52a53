"""Group spelling variants: words one letter apart, of which one is much more frequent.

Every way to drop or replace a letter of a word is looked up in a blocked Bloom filter of the words of the
resulting length, which all tasks hold. Only what the filters let through is written out and
shuffled, to be joined with the vocabulary itself, which removes false hits. An inserted letter
is a dropped one seen from the longer word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtlens.llm.bloom import MOST, blocked_filters, may_contain
from stmtlens.llm.components import store
from stmtlens.llm.words import mix, slices

#: What words are made of once A-Z are in lower case: a-z and U+00C0 to U+00FF.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.int64)
#: Words of more letters share one filter.
LONG = 64
#: Letters looked at together.
_CHUNK = 1 << 16


@dataclass
class Runs:
    """The runs of letters in several texts, with A-Z in lower case, as ranges of bytes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    lead: np.ndarray

    def sizes(self) -> np.ndarray:
        """Letters in each run: its bytes but for the second ones."""
        seconds = np.concatenate([[0], np.cumsum(self.lead)])
        return self.end - self.start - (seconds[self.end] - seconds[self.start])


def letter_runs(texts: pa.Array) -> Runs:
    """Longest runs of A-Z, a-z and U+00C0 to U+00FF; the latter are two bytes, of which the first is C3."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    upper = (data >= 65) & (data <= 90)
    data = data + 32 * upper.astype(np.uint8)
    lead = data == 0xC3
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data >= 97) & (data <= 122) | lead
    inside[1:] |= lead
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    return Runs(data, np.flatnonzero(inside & (~before | edge)), np.flatnonzero(before & (~inside | edge)), offsets, lead)


def vocabulary(docs: DataFrame, letters: int = 5, occurrences: int = 3, text_column: str = "text") -> DataFrame:
    """(word, n) for each word of at least so many letters that occurs at least so often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                runs = letter_runs(part.column("text"))
                long_ = runs.sizes() >= letters
                start, end = runs.start[long_], runs.end[long_]
                change = np.zeros(len(runs.data) + 1, np.int8)
                change[start] += 1
                np.subtract.at(change, end, 1)  # a run may end where the next text's begins
                offsets = np.concatenate([[0], np.cumsum(end - start)])
                inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
                words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(runs.data[inside]))
                counts = pc.value_counts(words)
                yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])

    found = docs.select(docs[text_column].cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def _at(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """What a letter at a place adds to a word's hash."""
    return mix((place << 21 | letter).astype(np.uint64))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their positions, and their letters as rows."""
    size = np.array([len(word) for word in words], np.int64)
    for length in np.unique(size).tolist():
        at = np.flatnonzero(size == length)
        step = max(1, _CHUNK // max(1, length))
        for i in range(0, len(at), step):
            some = at[i : i + step]
            yield some, np.frombuffer("".join(words[k] for k in some.tolist()).encode("utf-32-le"), "<u4").astype(np.int64).reshape(len(some), length)


def word_hashes(words: list[str]) -> np.ndarray:
    out = np.zeros(len(words), np.uint64)
    for at, letters in _by_length(words):
        out[at] = mix(_at(np.arange(letters.shape[1]), letters).sum(1, dtype=np.uint64))
    return out


def possible_neighbours(words: list[str], filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Positions of words, and a word one edit away that the filters may hold; each pair once.

    Of two words of the same length the one with the lesser letter finds the other, else the longer one does.
    """
    for at, letters in _by_length(words):
        length = letters.shape[1]
        place = np.arange(length)
        own = _at(place, letters)
        total = own.sum(1, dtype=np.uint64)[:, None]
        # Without letter i, those after it move forward by one place.
        moved = _at(np.maximum(place - 1, 0), letters)
        after = moved[:, ::-1].cumsum(1, dtype=np.uint64)[:, ::-1] - moved
        shorter = mix(own.cumsum(1, dtype=np.uint64) - own + after)
        new = np.ones(letters.shape, bool)
        new[:, 1:] = letters[:, 1:] != letters[:, :-1]  # of equal letters in a row, dropping any gives the same
        row, i = np.nonzero(new)
        hit = may_contain(filters.get(min(length - 1, LONG)), shorter[row, i])
        row, i = row[hit], i[hit]
        yield at[row], [words[w][:k] + words[w][k + 1 :] for w, k in zip(at[row].tolist(), i.tolist(), strict=True)]
        rest, same = total - own, filters.get(min(length, LONG))
        for letter in LETTERS:
            row, i = np.nonzero(letters < letter)
            hit = may_contain(same, mix(rest[row, i] + _at(place, letter)[i]))
            row, i = row[hit], i[hit]
            yield at[row], [words[w][:k] + chr(letter) + words[w][k + 1 :] for w, k in zip(at[row].tolist(), i.tolist(), strict=True)]


def near_words(words: DataFrame, most: int = MOST) -> DataFrame:
    """(word, near, near_n) for any two of the distinct words (word, n) that are one edit apart, both ways round.

    The filters take `most` bytes at most; a vocabulary too large for them only has more false hits to join.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            shard = np.minimum([len(word) for word in texts], LONG).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(word_hashes(texts).view(np.int64))], ["shard", "hash"])

    filters = words.sparkSession.sparkContext.broadcast(blocked_filters(words.select("word").mapInArrow(hashed, "shard int, hash long"), most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, near in possible_neighbours(batch.column("word").to_pylist(), filters.value):
                if near:
                    yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(at)) for c in ("word", "n")), pa.array(near)], ["word", "n", "near"])

    possible = words.select("word", "n").mapInArrow(run, "word string, n long, near string")
    pairs = possible.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    ways = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(ways).alias("way")).select("way.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that the forms (word, form) lead to.

    Each round doubles the steps taken. As a form is at least twice as frequent as its word, few are ever needed.
    """
    to = store(forms.select("word", F.col("form").alias("root")))
    while True:
        further = to.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = store(to.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        to = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return to


def spelling_variants(docs: DataFrame, letters: int = 5, occurrences: int = 3, times: int = 2, text_column: str = "text") -> DataFrame:
    """Each word of the texts with the more frequent spelling that it is a variant of.

    Words are the longest runs of Latin letters, A-Z in lower case, of at least `letters` letters
    and `occurrences` occurrences (n). n_near counts the other words that differ by one
    inserted, dropped or replaced letter. form is the most frequent of these, the first in order
    of code points among equals, if it occurs at least `times` as often, and form_n its count;
    root is where forms lead to in the end, the word itself if it has none.

    Null and empty texts have no words; repeated rows count as often as they occur; other columns are ignored.
    An empty table gives no rows.
    """
    words = store(vocabulary(docs, letters, occurrences, text_column))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.order") >= times * F.col("n")
    found = store(words.join(near, "word", "left").select("word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.order")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
