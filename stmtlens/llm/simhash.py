"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints within the distance are found by joining a binary trie with itself: pairs of
nodes are followed down together, the bits in which their paths differ are added up, and a
pair is dropped as soon as it exceeds its allowance. The fingerprint is cut into one block
more than the distance, and a trie is built from each block on, going round. For any two
fingerprints within the distance there is a block from which the differing bits never run
ahead of the share of blocks passed; so the first block must be equal and the allowance grows
by one bit with each further block, which prunes far more than one trie would.

Equal first blocks are what Spark shuffles on. A block value with many fingerprints, such as
that of a large group of near copies, is dealt out as pairs of bounded parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtlens.llm.components import connected_components, keep

BITS = 64
#: Fingerprints of one block value that a task compares at a time, and of all a task should get.
PART, TASK = 1 << 15, 1 << 20
#: Node pairs followed at a time; bounds a task's memory.
PAIRS = 1 << 20


def fingerprint(text: bytes, size: int = 4) -> int:
    """The SimHash of the text's word shingles as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts.tolist(), ends[size - 1 :].tolist()) if len(words) >= size else [(0, len(line))]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans], ">u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, size: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, bits) for every document: the fingerprint as a long, 0 for a text without words."""
    narrow = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint((text.as_py() or "").encode(), size) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "bits"])

    return narrow.mapInArrow(run, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, bits long")


def _blocks(distance: int) -> list[int]:
    """Sizes of the blocks, the larger ones first."""
    return [BITS // (distance + 1) + (i < BITS % (distance + 1)) for i in range(distance + 1)]


class _Groups:
    """Labels of connected fingerprints, the least position of each group so far."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.label[a], self.label[b]
            differ = x != y
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            if not len(a):
                return
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while (self.label[self.label] != self.label).any():
                self.label = self.label[self.label]

    def joined(self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> np.ndarray:
        """Whether all positions of both ranges are in one group already."""
        turns = np.concatenate([[0], np.cumsum(self.label[1:] != self.label[:-1])])
        return (self.label[a] == self.label[b]) & (turns[a] == turns[a_end - 1]) & (turns[b] == turns[b_end - 1])


def linked(values: np.ndarray, group: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values of a group which are within the distance, as positions.

    sizes are those of the blocks, one more than the distance. Values are distinct and sorted
    within each group, whose members share their first block. The links form a forest: no
    more of them than values, however many pairs are near.
    """
    distance = len(sizes) - 1
    allowed = np.repeat(np.arange(len(sizes)), sizes)
    begin = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(values) else np.zeros(0, np.int64)
    end = np.append(begin[1:], len(values))[: len(begin)]
    known = _Groups(len(values))
    many = end - begin > 1
    stack = [(sizes[0], begin[many], end[many], begin[many], end[many], np.zeros(int(many.sum()), np.int64))]
    ones = {}
    while stack:
        bit, a, a_end, b, b_end, errors = stack.pop()
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(values[x] ^ values[y]) <= distance
            known.link(x[near], y[near])
            a, a_end, b, b_end, errors = (v[~single] for v in (a, a_end, b, b_end, errors))
        if len(a) > 64:
            open_ = ~known.joined(a, a_end, b, b_end)
            a, a_end, b, b_end, errors = (v[open_] for v in (a, a_end, b, b_end, errors))
        if not len(a):
            continue
        if len(a) > PAIRS:  # fewest errors first: they connect groups whose other pairs then need no look
            order = np.argsort(-errors, kind="stable")
            half = len(a) // 2
            stack += [(bit, *(v[part] for v in (a, a_end, b, b_end, errors))) for part in (order[:half], order[half:])]
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(BITS - 1 - bit)) & np.uint64(1), dtype=np.int64)])
        count = ones[bit]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        same = a == b
        children = [
            (a, a_mid, b, b_mid, errors),
            (a_mid, a_end, b_mid, b_end, errors),
            (a, a_mid, b_mid, b_end, errors + 1),
            tuple(v[~same] for v in (a_mid, a_end, b, b_mid, errors + 1)),
        ]
        a, a_end, b, b_end, errors = (np.concatenate(v) for v in zip(*children, strict=True))
        alone = (a == b) & (a_end - a == 1)
        fit = (a < a_end) & (b < b_end) & (errors <= allowed[bit]) & ~alone
        stack.append((bit + 1, *(v[fit] for v in (a, a_end, b, b_end, errors))))
    at = np.flatnonzero(known.label != np.arange(len(values)))
    return at, known.label[at]


def near_links(bits: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `bits` within the distance."""
    sizes = _blocks(distance)
    turned = []
    for i, size in enumerate(sizes):
        before = sum(sizes[:i])
        turn = F.shiftleft("bits", before).bitwiseOR(F.shiftrightunsigned("bits", BITS - before)) if before else F.col("bits")
        turned.append(F.struct(F.lit(i).alias("trie"), F.shiftrightunsigned(turn, BITS - size).alias("block")))
    distinct = keep(bits.select("bits").distinct())
    keyed = distinct.select("bits", F.explode(F.array(*turned)).alias("key")).select("bits", "key.*")
    large = keyed.groupBy("trie", "block").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("bits"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = keyed.join(large, ["trie", "block"], "left").withColumn("part", part)
    others = F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1), lambda i: F.struct(F.least("part", i).alias("x"), F.greatest("part", i).alias("y")))
    dealt = dealt.select("bits", "trie", "block", F.explode(others).alias("pair"))
    dealt = dealt.select("bits", "trie", F.xxhash64("trie", "block", "pair.x", "pair.y").alias("node"))
    tasks = max(int(bits.sparkSession.conf.get("spark.sql.shuffle.partitions")), distinct.count() * len(sizes) // TASK + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        value, trie, node = (table.column(c).to_numpy() for c in ("bits", "trie", "node"))
        for i in range(len(sizes)):
            of = trie == i
            raw, group = value[of].view(np.uint64), node[of]
            before = sum(sizes[:i])
            turn = (raw << np.uint64(before)) | (raw >> np.uint64(BITS - before)) if before else raw
            order = np.lexsort((turn, group))
            raw, turn, group = raw[order], turn[order], group[order]
            block = turn >> np.uint64(BITS - sizes[i])  # a node's number is a hash, which two blocks may share
            change = (group[1:] != group[:-1]) | (block[1:] != block[:-1])
            a, b = linked(turn, np.concatenate([[0], np.cumsum(change)])[: len(turn)], sizes[i:] + sizes[:i])
            yield pa.RecordBatch.from_arrays([pa.array(raw[a].view(np.int64)), pa.array(raw[b].view(np.int64))], ["a", "b"])

    return dealt.repartition(tasks, "node").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, distance: int = 4, size: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's fingerprint and the group of documents it is a near copy of.

    Words are runs of non-blank characters with A-Z in lower case; shingles have `size` words,
    a shorter text is one shingle and a text without words (or null) has fingerprint zero.
    Fingerprints that differ in `distance` bits or fewer are linked. Returns doc_id,
    fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id that links
    lead to, the document's own included. An empty table gives no rows.
    """
    found = keep(fingerprints(docs, size, id_column, text_column))
    least = found.groupBy("bits").agg(F.min("doc_id").alias("least"))
    joined = connected_components(near_links(found, distance)).withColumnRenamed("id", "bits")
    groups = least.join(joined, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    first = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    label = groups.join(first, "component").select("bits", "component_id")
    return found.join(label, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document: 4-word shingles, 4 bits at most."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
