"""Remove passages that repeat, word for word, anywhere earlier in the corpus.

Level-wise doubling: windows of half the length are compared first, and only where they
repeat are windows of the full length looked at. A text's half windows are represented by
those with the least hash of their neighbourhood; equal full windows hold the same one, so
nothing is missed though only one in six or so is shuffled.

Both levels are an aggregate by hash, which combines before it shuffles: a passage that a
third of all documents share moves once per task. What comes back to a document is the
complement of what repeats, the windows found nowhere else and those found here first, so no
group of equal windows is ever gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stmtlens.llm.components import store
from stmtlens.llm.words import Words, find_words, mix, slices

_TOP = np.uint64(2**64 - 1)
#: More than any place in a text.
_ONE = 1 << 32


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each word on; those that run over the end count as _TOP.

    Windows of an even size are made of two halves, so that each level doubles the last.
    """
    if size == 1:
        return words
    half = window_hashes(words, size // 2)
    out = np.full(len(words), _TOP)
    n = len(words) - size + 1
    if n > 0:
        out[:n] = mix(half[:n] * np.uint64(0x9E3779B97F4A7C15) + half[size // 2 : size // 2 + n])
        if size % 2:
            out[:n] = mix(out[:n] * np.uint64(0xC2B2AE3D27D4EB4F) + words[size - 1 : size - 1 + n])
    return out


def _least(values: np.ndarray, size: int, fill: np.uint64 = _TOP) -> np.ndarray:
    """The least of values[i : i + size] for each i, by doubling."""
    out, done = values, 1
    while done < size:
        step = min(done, size - done)
        out = np.minimum(out, np.concatenate([out[step:], np.full(min(step, len(out)), fill)]))
        done += step
    return out


class Windows:
    """The windows of a batch of texts at both lengths."""

    def __init__(self, words: Words, size: int):
        self.words, self.size, self.half = words, size, size // 2
        self.hashes = words.hashes()
        n = np.diff(words.first)
        left = np.repeat(words.first[1:], n) - np.arange(len(self.hashes))
        self.valid = left >= size
        self.short = window_hashes(self.hashes, self.half)
        self.span = size - self.half + 1
        self.least = _least(self.short, self.span)

    def anchors(self) -> np.ndarray:
        """Positions of the half windows that represent a window."""
        most = ~_least(~np.where(self.valid, self.least, np.uint64(0))[::-1], self.span)[::-1]
        return np.flatnonzero((most == self.short) & (most > 0))

    def at(self, positions: pa.Array) -> np.ndarray:
        """Positions within the batch of positions within each text."""
        positions = positions.fill_null([])
        return positions.flatten().to_numpy(zero_copy_only=False) + np.repeat(self.words.first[:-1], positions.value_lengths().to_numpy(zero_copy_only=False))

    def candidates(self, unique: pa.Array) -> np.ndarray:
        """Whether each window's half window repeats; unique: those that don't, by text."""
        only = np.full(len(self.short), _TOP)
        at = self.at(unique)
        only[at] = self.short[at]
        return self.valid & (_least(only, self.span) != self.least)


def _places(docs: DataFrame, size: int, columns: list[str], rows: Callable[[Windows, pa.RecordBatch], tuple[np.ndarray, list[np.ndarray]]]) -> DataFrame:
    """A row for each position that `rows` picks: doc_id, key, other_text, place (in the text) and its hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                windows = Windows(find_words(part.column("text")), size)
                at, values = rows(windows, part)
                text = np.searchsorted(windows.words.first, at, side="right") - 1
                place = (at - windows.words.first[text]).astype(np.int32)
                origin = [part.column(c).take(pa.array(text)) for c in ("doc_id", "key", "other_text")]
                yield pa.RecordBatch.from_arrays([*origin, pa.array(place), *(pa.array(v.view(np.int64)) for v in values)], ["doc_id", "key", "other_text", "place", *columns])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {doc_id}, key long, other_text long, place int, " + ", ".join(f"{c} long" for c in columns))


def _key(docs: DataFrame) -> Column:
    """What names a text: its id, or other_text where the id alone doesn't tell.

    An id that isn't a whole number is hashed. Those that are mostly have few digits, which take less room.
    """
    whole = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    name = F.col("doc_id").cast("long") if whole else F.xxhash64("doc_id")
    return F.when(F.col("other_text") == 0, name).otherwise(F.col("other_text"))


def _named(docs: DataFrame) -> DataFrame:
    """The texts with `other_text` and `key`.

    other_text is 0 but where the id is null or other texts have it too; there it is a hash of id
    and text. So windows, of which there are many, carry no hash of their text as a rule.
    """
    hashed = F.xxhash64("doc_id", "text")
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(hashed).alias("low"), F.max(hashed).alias("high"))
    several = store(ids.where("low < high").select("doc_id", F.lit(True).alias("several")))
    marked = docs.join(several, "doc_id", "left")
    marked = marked.select("doc_id", "text", F.when(F.col("doc_id").isNull() | F.col("several"), hashed).otherwise(0).alias("other_text"))
    return marked.withColumn("key", _key(marked))


def _by_text(places: DataFrame, name: str) -> DataFrame:
    """The places of each text as one array, as long as the text at most."""
    return places.groupBy("key").agg(F.collect_list("place").alias(name))


def without_repeats(docs: DataFrame, size: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts without the words covered by a window that also starts earlier.

    A window is `size` consecutive words of a text; earlier means in a document with a smaller
    id, or further to the front of the same one. Windows are judged on the input. Returns
    doc_id, n_words, n_removed and text, the kept words joined by one blank; a null text has
    no words. Rows with the same id and text are treated as one document and keep the same
    words; other texts with the same id, or without one, come in the order of their hashes. A
    null id comes before all others. An empty table gives no rows.
    """
    narrow = _named(docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text")))

    def short(windows: Windows, part: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        at = windows.anchors()
        return at, [windows.short[at]]

    def full(windows: Windows, part: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        at = np.flatnonzero(windows.candidates(part.column("unique")))
        other = window_hashes(windows.words.hashes(1), size) >> np.uint64(32)  # 96 bits tell windows apart
        return at, [window_hashes(windows.hashes, size)[at], other[at]]

    found = _places(narrow.where(F.length("text") >= 2 * size - 1), size, ["hash"], short)
    # One number both counts and names the place: there are many rows, and each column takes room.
    total = F.try_sum(F.col("place") + F.lit(_ONE)).alias("total")  # null if there are too many to count
    single = found.groupBy("hash").agg(F.min("key").alias("key"), total).where(F.col("total") < 2 * _ONE)
    single = single.select("key", (F.col("total") - _ONE).cast("int").alias("place"))
    marked = narrow.join(_by_text(single, "unique"), "key", "left")
    repeated = _places(marked, size, ["hash", "other"], full)
    first = repeated.groupBy("hash", "other").agg(F.min(F.struct("doc_id", "other_text", "place")).alias("at")).select("at.*")
    first = first.withColumn("key", _key(first))
    marked = marked.join(_by_text(first, "first"), "key", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                windows = Windows(find_words(part.column("text")), size)
                later = windows.candidates(part.column("unique"))
                later[windows.at(part.column("first"))] = False
                change = np.zeros(len(later) + size, np.int64)
                change[: len(later)] += later
                change[size:] -= later
                kept = np.cumsum(change)[: len(later)] == 0
                words = windows.words
                total = np.concatenate([[0], np.cumsum(~kept)])
                texts = [words.text_of(i, kept[words.first[i] : words.first[i + 1]]) for i in range(len(part))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(total[words.first])), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    return marked.mapInArrow(run, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string")


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """Every document's word counts and a digest of what is left without repeated 20-word windows."""
    kept = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
