"""Words of a batch of texts as byte ranges, and 64-bit hashes of them, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Arrow keeps a batch's texts in one buffer, so words are found and hashed
for the whole batch at once and no Python object is made for each word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of several texts; the words of text i are those from first[i] to first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(padded) - 7,), "<u8", buffer=padded, strides=(1,))
        size = self.end - self.start
        h = mix(size.astype(np.uint64) + np.uint64(seed) * _STEP + _MIX)
        rest, at, left = np.arange(len(size)), self.start, size
        while len(rest):
            lane = eight[at] & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * np.minimum(left, 8).astype(np.uint64)))
            h[rest] = mix(h[rest] ^ lane) + _STEP
            more = left > 8
            rest, at, left = rest[more], at[more] + 8, left[more] - 8
        return h

    def text_of(self, i: int, keep: np.ndarray | None = None) -> bytes:
        """The words of text i joined by one space, or those of them where keep is true."""
        at = slice(self.first[i], self.first[i + 1])
        words = zip(self.start[at].tolist(), self.end[at].tolist(), strict=True)
        raw = self.data[self.start[at][0] : self.end[at][-1]].tobytes() if at.start < at.stop else b""
        base = int(self.start[at][0]) if raw else 0
        if keep is None:
            return b" ".join(raw[a - base : b - base] for a, b in words)
        return b" ".join(raw[a - base : b - base] for (a, b), kept in zip(words, keep.tolist(), strict=True) if kept)


def find_words(texts: pa.Array) -> Words:
    """The words of each text; a null has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(BLANK[data], out=inside[:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (~before | edge))
    end = np.flatnonzero(before & (~inside | edge))
    return Words(data, start, end, np.searchsorted(start, offsets))


def slices(batch: pa.RecordBatch, column: str, most: int = 32 << 20):
    """Parts of the batch whose texts hold about `most` bytes at most, or a single row."""
    sizes = np.zeros(len(batch), np.int64)
    if len(batch):
        texts = batch.column(column).fill_null("").cast(pa.large_string())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8))
    total, begin = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield batch.slice(begin, i - begin)
            total, begin = 0, i
        total += size
    if begin < len(batch):
        yield batch.slice(begin)
