"""Pack tokenised documents into training sequences of a fixed length with little padding.

Best-fit decreasing: documents longer than a sequence are first cut into full ones; what is
left is placed longest first, each piece into the open sequence with the least room that
still holds it. A segment tree over the possible amounts of room finds that sequence in a
dozen steps, however many are open.

Each Spark task packs the documents it reads and no row moves between tasks, so a hot source
or a very long document needs no special care and a lost task is simply run again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtlens.llm.bpe import word_encoder
from stmtlens.llm.words import find_words, slices

#: Tokens that one task packs at a time; bounds its memory (4 bytes each).
BATCH_TOKENS = 16 << 20
#: Room of fewer tokens than this is left as padding rather than filled by a cut document.
LEAST_CUT = 32

# (document, first token, length)
Piece = tuple[int, int, int]


class RoomTree:
    """Open sequences by the room they have; finds the least sufficient room."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        at = room + self.leaves
        while at:
            self.filled[at] += 1
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """A sequence with the least room of `need` or more, and that room; it is removed."""
        at = need + self.leaves
        while not self.filled[at]:
            while at & 1:  # a right child: what lies further right is above
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        room = at - self.leaves
        while at:
            self.filled[at] -= 1
            at >>= 1
        return self.open[room].pop(), room


def best_fit(sizes: list[int], length: int) -> list[list[Piece]]:
    """Sequences of pieces of the documents whose token counts are given."""
    full, rest = [], []
    for i, size in enumerate(sizes):
        whole = size - size % length
        full += [[(i, at, length)] for at in range(0, whole, length)]
        if size > whole:
            rest.append((i, whole, size - whole))
    rest.sort(key=lambda piece: -piece[2])
    tree, packed, room = RoomTree(length), [], []
    for piece in rest:
        found = tree.take(piece[2])
        at, free = found or (len(packed), length)
        if found is None:
            packed.append([])
            room.append(length)
        packed[at].append(piece)
        room[at] = free - piece[2]
        if room[at]:
            tree.add(at, room[at])
    return full + _fill(packed, room, length)


def _fill(packed: list[list[Piece]], room: list[int], length: int) -> list[list[Piece]]:
    """Cut the documents of the emptiest sequences to fill the room of the others.

    The last one that stays partly filled is split into sequences whose lengths are powers
    of two, which need no padding.
    """
    order = sorted((at for at in range(len(packed)) if room[at] >= LEAST_CUT), key=lambda at: room[at])
    first, last = 0, len(order) - 1
    while first < last:
        to, source = order[first], order[last]
        doc, start, size = packed[source].pop()
        moved = min(size, room[to])
        packed[to].append((doc, start + size - moved, moved))
        room[to] -= moved
        room[source] += moved
        if size > moved:
            packed[source].append((doc, start, size - moved))
        first += not room[to]
        last -= not packed[source]
    out = [pieces for at, pieces in enumerate(packed) if pieces and not (first == last and at == order[first])]
    if first == last and packed[order[first]]:
        left = packed[order[first]][::-1]
        total = length - room[order[first]]
        while total:
            need = 1 << (total.bit_length() - 1)
            total -= need
            out.append([])
            while need:
                doc, start, size = left.pop()
                taken = min(size, need)
                out[-1].append((doc, start, taken))
                need -= taken
                if size > taken:
                    left.append((doc, start + taken, size - taken))
    return out


SCHEMA = "doc_id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of documents placed in sequences of at most `length` tokens.

    tokenizer is the path of a word-level BPE file, `word_bpe_49k.json` in TOKENIZER_DIR by
    default, which every executor can open. A document is its token ids and then `end_id`;
    a null or empty text has that id alone. Returns one row per piece: doc_id, start (tokens
    of the document before it), length, doc_tokens, sequence_id, offset (its place in the
    sequence) and ids, the token ids as little-endian unsigned 32-bit numbers. Rows with a
    null or repeated id are packed like any others. An empty table gives no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    narrow = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        names, ids, sizes, held = [], [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            if not sizes:
                return
            size, tokens = np.concatenate(sizes), np.concatenate(ids)
            first = np.cumsum(size) - size
            rows = [(*piece, sequence + i) for i, pieces in enumerate(best_fit(size.tolist(), length)) for piece in pieces]
            sequence = rows[-1][3] + 1
            doc, start, taken, to = np.array(rows, np.int64).T
            new = np.concatenate([[True], to[1:] != to[:-1]])
            before = np.cumsum(taken) - taken
            offset = before - np.repeat(before[new], np.diff(np.append(np.flatnonzero(new), len(to))))
            column = pa.concat_arrays(names)
            for at in range(0, len(doc), 4096):
                part = slice(at, at + 4096)
                spans = zip((first[doc[part]] + start[part]).tolist(), taken[part].tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [column.take(pa.array(doc[part])), *(pa.array(x) for x in (start[part], taken[part], size[doc[part]], to[part], offset[part])), pa.array([tokens[a : a + n].tobytes() for a, n in spans], pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

        for batch in batches:
            for part in slices(batch, "text"):
                tokens, size = word_encoder(path).encode(find_words(part.column("text")))
                ids.append(np.insert(tokens, np.cumsum(size), end_id).astype("<u4"))
                sizes.append(size + 1)
                names.append(part.column("id"))
                held += len(ids[-1])
                if held >= BATCH_TOKENS:
                    yield from packed()
                    names, ids, sizes, held = [], [], [], 0
        yield from packed()

    return narrow.mapInArrow(run, SCHEMA.format(id=narrow.schema["id"].dataType.simpleString()))


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
