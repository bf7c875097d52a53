"""Sampled SentencePiece segmentations that can be reproduced, and their exact decoding.

Forward filtering, backward sampling: going forward over a stretch of text, each position gets
the total weight of all ways to reach it by vocabulary pieces; going backward from the end,
each piece is drawn in proportion to the weight that runs through it. The draw at a position
depends only on the row's key, the seed and the position, so a row is segmented alike in any
partition, batch or order.

No piece of the vocabulary joins a blank to what stands before it, so stretches start at
blanks. Each distinct stretch of a batch is filtered once; the draws of all its occurrences
are then made together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtlens.llm.bpe import ragged
from stmtlens.llm.words import mix, slices

BLANK = "▁"
#: Blanks and what follows them, up to the next blank; a line feed is no part of any longer piece.
_STRETCH = re.compile(r" *[^ \n]+| +|\n")


class PieceSampler:
    """Encodes and decodes under one vocabulary; use :func:`sampler` to load a file once."""

    def __init__(self, path: str, sharpness: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.ids: dict[str, int] = {}
        self.raw: list[bytes] = []
        self.bytes = np.zeros(256, np.int64)
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.raw.append(bytes([int(piece[3:-1], 16)]))
                self.bytes[self.raw[-1][0]] = i
            elif model.is_control(i) or model.is_unknown(i):
                self.raw.append(b"")
            else:
                piece = piece.replace(BLANK, " ")
                self.raw.append(piece.encode())
                self.ids[piece] = i
        if any(" " in piece.lstrip(" ") or "\n" in piece for piece in self.ids):
            raise ValueError(f"{path} has pieces that go on after a blank or hold a line feed")
        # The file ranks pieces by how often they came up; by Zipf's law a rank stands for a frequency.
        self.log_weight = -sharpness * np.log(np.arange(1, size + 1))
        # A trie of the pieces: child[i] is reached from node keys[i] >> 21 by the character keys[i] % 2**21.
        nodes: dict[int, int] = {}
        piece_at = [-1]
        for piece, i in self.ids.items():
            node = 0
            for letter in piece:
                node = nodes.setdefault(node << 21 | ord(letter), len(piece_at))
                if node == len(piece_at):
                    piece_at.append(-1)
            piece_at[node] = i
        self.keys = np.array(sorted(nodes), np.int64)
        self.child = np.array([nodes[key] for key in self.keys.tolist()], np.int64)
        self.piece_at = np.array(piece_at)

    def _edges(self, letters: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece in the stretches: its first and last letter and its id.

        last has each letter's last letter of the stretch. A letter that is no piece is spelled
        out in bytes later and has id -1 here.
        """
        start, node, size, found = np.arange(len(letters)), np.zeros(len(letters), np.int64), 0, []
        while len(start):
            key = node << 21 | letters[start + size]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            node = np.where(hit, self.child[at], 0)
            piece = self.piece_at[node]
            kept = (piece >= 0) | (size == 0)
            found.append((start[kept], start[kept] + size, piece[kept]))
            size += 1
            hit &= start + size <= last[start]
            start, node = start[hit], node[hit]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (start, start, start)

    def lattices(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward filtering of all stretches together.

        Returns for each letter the first edge that ends with it, and for each edge the letters
        before it in its stretch, its piece and its share of the weight that arrives there,
        the shares of the edges before it added.
        """
        letters = np.frombuffer("".join(stretches).encode("utf-32-le"), "<u4").astype(np.int64)
        length = np.array([len(x) for x in stretches], np.int64)
        first = np.repeat(np.cumsum(length) - length, length)
        start, end, piece = self._edges(letters, first + np.repeat(length, length) - 1)
        order = np.lexsort((end, end - first[end]))
        start, end, piece = start[order], end[order], piece[order]
        weight, total, share = self.log_weight[piece], np.zeros(len(letters)), np.zeros(len(end))
        begin = start - first[end]
        bounds = np.flatnonzero(np.diff(end - first[end], prepend=-1, append=-1)) if len(end) else []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):  # all edges that end with the first letter, the second ...
            arriving = weight[a:b] + np.where(begin[a:b] > 0, total[start[a:b] - 1], 0)
            new = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            many = np.diff(new, append=b - a)
            most = np.maximum.reduceat(arriving, new)
            part = np.exp(arriving - np.repeat(most, many))
            whole = np.add.reduceat(part, new)
            total[end[a:b][new]] = most + np.log(whole)
            upto = np.cumsum(part)
            share[a:b] = (upto - np.repeat(upto[new] - part[new], many)) / np.repeat(whole, many)
            share[a:b][new + many - 1] = 1
        edge_of = np.zeros(len(letters), np.int64)
        edge_of[end[::-1]] = np.arange(len(end))[::-1]
        return edge_of, begin, piece, share

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        seen: dict[str, int] = {}
        code, of = [], []
        for text in texts:
            found = _STRETCH.findall(" " + text) if text else []
            code += [seen.setdefault(x, len(seen)) for x in found]
            of.append(len(found))
        code = np.array(code, np.int64)
        text_of = np.repeat(np.arange(len(texts)), of)
        length = np.array([len(x) for x in seen], np.int64)
        node_of = np.cumsum(length) - length  # its first letter
        stretches = list(seen)
        edge_of, begin, piece, share = self.lattices(stretches)
        place = np.cumsum(length[code]) - length[code]
        place -= place[np.searchsorted(text_of, text_of)]  # counted from the text's first stretch
        active, at = np.arange(len(code)), length[code]
        drawn: list[tuple[np.ndarray, np.ndarray]] = []
        while len(active):
            node = node_of[code[active]] + at - 1
            position = (place[active] + at).astype(np.uint64)
            draw = (mix(keys[text_of[active]] + position * np.uint64(0xD1B54A32D192ED03)) >> np.uint64(11)) * 2.0**-53
            edge = edge_of[node]
            while (later := draw >= share[edge]).any():
                edge = edge + later
            drawn.append((active, np.where(piece[edge] < 0, -at, piece[edge])))
            at = begin[edge]
            going = at > 0
            active, at = active[going], at[going]
        # Drawn from the end of each stretch; put them in order, a spelled-out character as its bytes.
        steps = np.bincount(np.concatenate([a for a, _ in drawn]) if drawn else code, minlength=len(code))
        first = np.cumsum(steps) - steps
        out = np.zeros(int(steps.sum()), np.int64)
        for i, (a, p) in enumerate(drawn):
            out[first[a] + steps[a] - 1 - i] = p
        owner = np.repeat(text_of, steps)
        spelled = np.flatnonzero(out < 0)
        if len(spelled):
            stretch = np.repeat(code, steps)[spelled]
            letters = [stretches[s][-p - 1].encode() for s, p in zip(stretch.tolist(), out[spelled].tolist(), strict=True)]
            size = np.ones(len(out), np.int64)
            size[spelled] = [len(x) for x in letters]
            start = np.cumsum(size) - size
            longer = np.repeat(out, size)
            longer[ragged(start[spelled], size[spelled])] = self.bytes[np.frombuffer(b"".join(letters), np.uint8)]
            out, owner = longer, np.repeat(owner, size)
        return out.astype(np.int32), np.bincount(owner, minlength=len(texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that the ids were made from, as binary."""
        raw = pa.array(self.raw, pa.large_binary()).take(ids.flatten())
        size = np.diff(np.frombuffer(raw.buffers()[1], np.int64, len(raw) + 1))
        bounds = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(ids.value_lengths())])]
        data = raw.buffers()[2]
        data = data.to_pybytes() if data is not None else b""
        # The first blank of a text was put there by the encoder.
        return pa.array([data[a + 1 : b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.binary())


@lru_cache(maxsize=2)
def sampler(path: str, sharpness: float) -> PieceSampler:
    return PieceSampler(path, sharpness)


def _path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_sampled(docs: DataFrame, model: str | None = None, seed: int = 0, sharpness: float = 1.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and ids, a sampled segmentation of each text into SentencePiece ids.

    `model` is the path of a SentencePiece file, `piece_bpe_32k.model` in TOKENIZER_DIR by
    default, which every executor can open. A greater `sharpness` favours common pieces more.
    The sample depends on the row's id, the seed and the text alone. A null or empty text has
    no ids; null or repeated ids do no harm; an empty table gives no rows.
    """
    path = _path(model)
    key = F.xxhash64(F.lit(seed), docs[id_column].cast("string"))
    narrow = docs.select(docs[id_column].alias("doc_id"), key.alias("key"), docs[text_column].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                keys = part.column("key").to_numpy().view(np.uint64)
                ids, size = sampler(path, sharpness).encode(part.column("text").fill_null("").to_pylist(), keys)
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))], ["doc_id", "ids"])

    return narrow.mapInArrow(run, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """The encoded rows with text, exactly as it was encoded; a row without ids has an empty text."""
    path = _path(model)
    narrow = encoded.select("doc_id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids").fill_null([])
            text = sampler(path, 1.0).decode(ids).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, text], ["doc_id", "ids", "text"])

    return narrow.mapInArrow(run, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def sampled_pieces(spark, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and a digest of the text decoded from it."""
    encoded = encode_sampled(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return decode(encoded).select("doc_id", "ids", F.size("ids").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256"))
