"""Near-duplicate documents by MinHash: sets of word shingles that are mostly the same.

Of each set, the least values under many universal hash functions are taken. Groups of these
are keys, and sets that share a key are candidates. Groups of copies can be very large, so
candidates are never paired up. Each set is first checked against one other, the one whose
signature is most alike among the first sets of its keys. Alternating large-star and small-star steps
make components of the links. Only where a key's sets are still in different components are
the rest compared, in cells of bounded size.

Equal sets count as one from the start, and every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtlens.llm.bloom import blocked_filters, may_contain
from stmtlens.llm.bpe import ragged
from stmtlens.llm.components import connected_components, store
from stmtlens.llm.words import find_words, mix, slices

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Shingles hashed at a time, so that they stay in the processor's cache.
_CHUNK = 1 << 15
#: Sets of each of the two parts that are compared in a cell, about.
PART = 1024


@dataclass
class ShingleSets:
    """The distinct shingles of several texts as sorted hashes; those of text i start at first[i]."""

    hashes: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]

    def digests(self) -> np.ndarray:
        """Two numbers for each set, 128 bits in all; equal sets have the same."""
        raw = b"".join(xxhash.xxh3_128_digest(self.of(i)) for i in range(len(self.first) - 1))
        return np.frombuffer(raw, np.int64).reshape(-1, 2)


def shingle_sets(texts: pa.Array, size: int) -> ShingleSets:
    """Each text's set of `size` words in a row, A-Z in lower case; a shorter text is one shingle."""
    words = find_words(texts)
    upper = (words.data >= 65) & (words.data <= 90)
    word = replace(words, data=words.data + 32 * upper.astype(np.uint8)).hashes()
    many = np.diff(words.first)
    run = word.copy()
    for k in range(1, size):  # a run that would go on in the next text is cut off below
        run[: len(word) - k] = mix(run[: len(word) - k] * _STEP + word[k:]) if len(word) > k else run[: len(word) - k]
    sets = []
    for begin, n in zip(words.first[:-1].tolist(), many.tolist(), strict=True):
        if n >= size:
            sets.append(np.unique(run[begin : begin + n - size + 1]))
        elif n:
            sets.append(np.frombuffer(xxhash.xxh3_64_digest(word[begin : begin + n].tobytes()), np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return ShingleSets(np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(x) for x in sets], dtype=np.int64)]))


def universal_hashes(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Factors (odd) and summands of `count` hash functions x -> factor * x + summand on 32 bits."""
    pick = mix(np.arange(2 * count, dtype=np.uint64) + np.uint64(seed) * _STEP)
    return (pick[:count] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), (pick[count:] >> np.uint64(32)).astype(np.uint32)


def minima(sets: ShingleSets, count: int) -> np.ndarray:
    """A row for each set with its least value under each of `count` hash functions; all ones if empty."""
    factor, summand = universal_hashes(count)
    short = (sets.hashes >> np.uint64(32)).astype(np.uint32)
    out = np.full((len(sets.first) - 1, count), np.uint32(2**32 - 1))
    filled = np.flatnonzero(np.diff(sets.first))
    begin, end = sets.first[filled], sets.first[filled + 1]
    at = 0
    while at < len(filled):
        stop = max(at + 1, int(np.searchsorted(end, begin[at] + _CHUNK, side="right")))
        part, starts = short[begin[at] : end[stop - 1]], begin[at:stop] - begin[at]
        value = np.empty_like(part)
        for i in range(count):
            np.multiply(part, factor[i], out=value)
            np.add(value, summand[i], out=value)
            out[filled[at:stop], i] = np.minimum.reduceat(value, starts)
        at = stop
    return out


def _signed(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Each document's number of shingles, the digest of their set, its keys in all bands and its sketch.

    A key stands for `rows` minima, the sketch holds the lowest bit of each of them all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                sets = shingle_sets(part.column("text"), size)
                least = minima(sets, bands * rows)
                key = mix(np.tile(np.arange(bands, dtype=np.uint64), (len(part), 1)) + _STEP)
                for k in range(rows):
                    key = mix(key ^ least[:, k::rows])
                sketch = np.zeros((len(part), -(-bands * rows // 64) * 8), np.uint8)
                bits = np.packbits((least & np.uint32(1)).astype(np.uint8), axis=1)
                sketch[:, : bits.shape[1]] = bits
                digests = sets.digests()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(sets.first)), *(pa.array(x) for x in digests.T), _lists(key.view(np.int64)), _lists(sketch.view(np.int64))], ["doc_id", "n_shingles", "high", "low", "keys", "sketch"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, high long, low long, keys array<long>, sketch array<long>")


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def _meeting(sets: DataFrame) -> DataFrame:
    """(key, node, least) for each set and each of its keys that another set has too; least is the key's least node."""
    keyed = sets.select("node", F.explode("keys").alias("key"))
    shared = store(keyed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("key", "least"))
    known = sets.sparkSession.sparkContext.broadcast(blocked_filters(shared.select(F.lit(0).alias("shard"), F.col("key").alias("hash"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            node = np.repeat(batch.column("node").to_numpy(), keys.value_lengths().to_numpy(zero_copy_only=False))
            key = keys.flatten().to_numpy()
            may = may_contain(known.value.get(0), key.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(node[may]), pa.array(key[may])], ["node", "key"])

    return sets.select("node", "keys").mapInArrow(run, "node long, key long").join(shared, "key")


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, shingles) for the wanted sets (node, high, low), worked out anew from the texts.

    A filter keeps most other texts' sets from being shuffled.
    """
    known = docs.sparkSession.sparkContext.broadcast(blocked_filters(wanted.select(F.lit(0).alias("shard"), F.col("low").alias("hash"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                sets = shingle_sets(part.column("text"), size)
                digests = sets.digests()
                _, at = np.unique(digests[:, 1], return_index=True)
                at = at[may_contain(known.value.get(0), digests[at, 1].view(np.uint64))]
                lists = pa.LargeListArray.from_arrays(pa.array(sets.first), pa.array(sets.hashes.view(np.int64))).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in digests[at].T), lists.cast(pa.list_(pa.int64()))], ["high", "low", "shingles"])

    found = docs.select("text").mapInArrow(run, "high long, low long, shingles array<long>")
    return found.groupBy("high", "low").agg(F.first("shingles").alias("shingles")).join(wanted, ["high", "low"]).select("node", "shingles")


def _best_partner(meeting: DataFrame, sets: DataFrame, percent: int, minima_: int) -> DataFrame:
    """(a, b): each set with the one, of the least nodes of its keys, whose signature is most alike.

    At the wanted similarity, each lowest bit of two minima differs with probability (1 - similarity) / 2;
    partners that differ in more bits than seven standard deviations beyond that are left out.
    """
    chance = (1 - percent / 100) / 2
    most = minima_ * chance + 7 * (minima_ * chance * (1 - chance)) ** 0.5
    pairs = meeting.where("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()
    pairs = pairs.join(sets.select(F.col("node").alias("a"), F.col("sketch").alias("x")), "a").join(sets.select(F.col("node").alias("b"), F.col("sketch").alias("y")), "b")
    apart = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    best = pairs.select("a", F.struct(apart.alias("apart"), "b").alias("partner")).where(F.col("partner.apart") <= most)
    return best.groupBy("a").agg(F.min("partner").alias("partner")).select("a", "partner.b")


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(full.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    common = both.select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size(F.array_intersect("x", "y")).alias("common"))
    return common.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def _cells(rest: DataFrame) -> DataFrame:
    """(cell, node, component, main): rows (key, node, component) dealt so that each pair worth a look meets in one cell.

    Of each key, the sets in the component with the least number are its main ones; they are linked
    already, so only the others must be compared, with one another and with the main ones. Both kinds
    are cut into parts of about PART sets; a cell gets a part of the others and a part of either kind.
    """
    sizes = rest.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(F.min(F.struct("component", "n")).alias("low"), F.sum("n").alias("n"), F.count("*").alias("components"))
    parts = sizes.where("components > 1").select("key", F.col("low.component").alias("low"), F.ceil(F.col("low.n") / PART).cast("int").alias("mains"), F.ceil((F.col("n") - F.col("low.n")) / PART).cast("int").alias("others"))
    dealt = rest.join(parts, "key").withColumn("main", F.col("component") == F.col("low"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("main"), F.col("mains")).otherwise(F.col("others"))).cast("int")
    dealt = dealt.withColumn("part", own)
    numbers = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    place = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    with_main = F.transform(numbers("mains"), lambda i: place(F.col("part"), i))
    with_others = F.transform(F.filter(numbers("others"), lambda i: i != F.col("part")), lambda i: place(F.greatest("part", i), -1 - F.least("part", i)))
    of_main = F.transform(numbers("others"), lambda i: place(i, F.col("part")))
    cells = F.when(F.col("main"), of_main).otherwise(F.concat(with_main, with_others))
    return dealt.select("key", "node", "component", "main", F.explode(cells).alias("at")).select(F.xxhash64("key", "at.row", "at.column").alias("cell"), "node", "component", "main")


def links_between(first: np.ndarray, shingles: np.ndarray, component: np.ndarray, main: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the components of a cell's sets wherever two sets are similar enough, as positions.

    The sets not in the main component are looked up, one after another, in an index from shingles to sets.
    """
    size = np.diff(first)
    _, code = np.unique(shingles, return_inverse=True)
    order = np.argsort(code, kind="stable")
    begin = np.concatenate([[0], np.cumsum(np.bincount(code))])
    owner = np.repeat(np.arange(len(size)), size)[order]
    component, links = component.copy(), []
    for a in np.flatnonzero(~main).tolist():
        if (component == component[a]).all():
            continue
        own = code[first[a] : first[a + 1]]
        common = np.bincount(owner[ragged(begin[own], begin[own + 1] - begin[own])], minlength=len(size))
        near = (100 * common >= percent * (size + size[a] - common)) & (component != component[a])
        while near.any():
            b = int(near.argmax())
            links.append((a, b))
            component[component == component[b]] = component[a]
            near &= component != component[a]
    return links


def _links_between_components(cells: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between sets of different components that meet in a cell."""
    rows = cells.join(full, "node").select("cell", "node", "component", "main", "shingles").repartition("cell").sortWithinPartitions("cell")

    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        node, component, main = (table.column(c).to_numpy() for c in ("node", "component", "main"))
        lists = table.column("shingles").combine_chunks()
        size = lists.value_lengths().to_numpy(zero_copy_only=False)
        found = links_between(np.concatenate([[0], np.cumsum(size, dtype=np.int64)]), lists.flatten().to_numpy(), component, main, percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            for at, end in zip(bounds[:-1], bounds[1:], strict=True):
                if at == end:
                    continue
                if open_ and open_[-1].column("cell")[-1].as_py() != cell[at]:
                    yield links(open_)
                    open_ = []
                open_.append(batch.slice(at, end - at))
        if open_:
            yield links(open_)

    return rows.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 2, bands: int = 48, rows: int = 6, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's number of shingles, the group of documents it is a near copy of, and whether it is kept.

    Words are runs of non-blank characters with A-Z in lower case; a text's set holds its
    distinct shingles of `size` words, or all its words as one if there are fewer. Two documents
    are linked if what their sets share is at least `percent` hundredths of their union.
    component_id is the smallest doc_id that links lead to, the document's own included; kept
    tells whether it is the document's own.

    Two sets of a similarity s become candidates with probability 1 - (1 - s ** rows) ** bands;
    with the default values one pair in two million of those at exactly 0.8 is missed. More rows
    and bands keep unlike texts apart in a larger corpus.

    A null text, or one without words, has no shingles and is linked with nothing. Repeated rows
    and equal texts are in one group. A null id is larger than all others: such a row is kept if
    its whole group has no id. Other columns are ignored. An empty table gives no rows.
    """
    narrow = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    signed = store(_signed(narrow, size, bands, rows))
    firsts = [F.first(c).alias(c) for c in ("keys", "sketch")]
    sets = store(signed.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("least_id"), *firsts).withColumn("node", F.monotonically_increasing_id()))
    meeting = store(_meeting(sets))
    full = store(_full_sets(narrow, meeting.select("node").distinct().join(sets.select("node", "high", "low"), "node"), size))
    links = store(_confirmed(_best_partner(meeting, sets, percent, bands * rows), full, percent))
    joined = connected_components(links).withColumnRenamed("id", "node")
    rest = store(meeting.join(joined, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component")))
    links = links.union(_links_between_components(_cells(rest), full, percent))
    joined = connected_components(links).withColumnRenamed("id", "node")
    groups = sets.select("high", "low", "node", "least_id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    label = groups.join(first, "component").select("high", "low", "component_id")
    found = signed.select("doc_id", "n_shingles", "high", "low").join(label, ["high", "low"], "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Near-copy group of every document: two-word shingles, four fifths of them shared."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
