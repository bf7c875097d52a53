"""Token ids of whole batches of texts under a word-level BPE vocabulary.

The vocabulary file is one of the ``tokenizers`` library whose merges never cross white
space and whose last piece of a word carries an end mark. A word's ids then don't depend on
its neighbours, so each distinct word of a batch is encoded once and its ids are copied to
every occurrence. Plain Latin words, the bulk of most corpora, go through ``tiktoken`` with
the same merges as ranks; every other word goes through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd

from stmtlens.llm.words import Words

END = "</w>"
#: Each line of words as letters whose lower case and normal form are the same in every library
#: and a run of marks, or else as it is.
_PARTS = re.compile(r"^(?:([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)|(.*))$", re.MULTILINE)


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable letter: byte by letter."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices start[i], start[i] + 1, ... (size[i] of them) of every i, one after another."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(int(size.sum()))


class WordEncoder:
    """Encodes words; use :func:`word_encoder` to load each file once per process."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        model = json.loads(Path(path).read_text(encoding="utf8"))["model"]
        letters, vocab = byte_letters(), model["vocab"]

        def raw(piece: str) -> bytes:
            last = piece.endswith(END)
            return bytes(letters[c] for c in (piece[: -len(END)] if last else piece)) + b" " * last

        # A blank stands for the end mark; joining it to a word's last byte comes before any merge.
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        pieces = [bytes([b]) for b in range(256)] + [bytes([b, 32]) for b in range(256)] + [raw(a + b) for a, b in pairs]
        ranks = {piece: i for i, piece in enumerate(dict.fromkeys(pieces))}
        ids = {raw(piece): i for piece, i in vocab.items() if set(piece.removesuffix(END)) <= letters.keys()}
        self.ids = np.array([ids.get(piece, 0) for piece in ranks], np.uint32)
        self.last = np.array([len(piece) > 1 and piece.endswith(b" ") for piece in ranks])
        self.merger = tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def _distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has."""
        parts: dict[str, int] = {"": 0}
        head, tail, other = [], [], []
        for letters, marks, odd in _PARTS.findall("\n".join(words)) if words else ():
            if odd:
                other.append(len(head))
                letters = marks = ""
            head.append(parts.setdefault(letters.lower(), len(parts)))
            tail.append(parts.setdefault(marks, len(parts)))
        head, tail = np.array(head, np.int64), np.array(tail, np.int64)
        merged = np.array(self.merger.encode_ordinary("".join(f"{part} " for part in parts if part)), np.int64)
        ends = np.concatenate([[0], np.flatnonzero(self.last[merged]) + 1])
        begins = np.concatenate([[0], ends[:-1]])
        own = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)]
        part_size = ends - begins
        size = part_size[head] + part_size[tail]
        size[other] = [len(x) for x in own]
        out = np.zeros(int(size.sum()), np.uint32)
        first = np.cumsum(size) - size
        for start, part in ((first, head), (first + part_size[head], tail)):
            out[ragged(start, part_size[part])] = self.ids[merged[ragged(begins[part], part_size[part])]]
        out[ragged(first[other], size[other])] = [x for ids in own for x in ids]
        return out, size

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and how many each text has."""
        code, distinct = pd.factorize(words.hashes())
        sample = np.zeros(len(distinct), np.int64)
        sample[code[::-1]] = np.arange(len(code))[::-1]
        raw = words.data.tobytes()
        spans = zip(words.start[sample].tolist(), words.end[sample].tolist(), strict=True)
        ids, size = self._distinct([raw[a:b].decode() for a, b in spans])
        first = np.cumsum(size) - size
        total = np.concatenate([[0], np.cumsum(size[code])])
        return ids[ragged(first[code], size[code])], np.diff(total[words.first])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
