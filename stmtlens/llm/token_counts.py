"""How many word pieces greedy longest-match gives each text, without building the pieces.

The automaton is that of Song et al., "Fast WordPiece Tokenization": a trie of the vocabulary
whose nodes also hold where to go on when no child matches, and how many pieces the greedy
tokeniser has then finished. Each character is looked at once, so a word takes time in
proportion to its length, however its pieces overlap.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stmtlens.llm.words import find_words, slices


class LongestMatch:
    """Counts the pieces of words under a vocabulary of byte strings.

    A piece with `end` set matches at the end of a word only. A word that can't be split into
    pieces counts as one unknown piece.
    """

    #: What the end of a word reads as; no text holds it, as it isn't a byte.
    END = 256

    def __init__(self, pieces: list[tuple[bytes, bool]]):
        self.next: list[dict[int, int]] = [{}]
        is_piece = [False]
        for piece, end in pieces:
            node = 0
            for symbol in [*piece, *[self.END] * end]:
                child = self.next[node].get(symbol)
                if child is None:
                    child = self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    is_piece.append(False)
                node = child
            is_piece[node] = True
        # fail: the node that stands for the unmatched rest after the finished pieces, or -1;
        # popped: the number of those pieces.
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for symbol, child in self.next[node].items():
                queue.append(child)
                if is_piece[child]:
                    self.fail[child], self.popped[child] = 0, 1
                    continue
                back, popped = self.fail[node], self.popped[node]
                while back >= 0 and symbol not in self.next[back]:
                    popped += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[child], self.popped[child] = self.next[back][symbol], popped

    def count(self, word: bytes) -> int:
        node, pieces = 0, 0
        following, fail, popped = self.next, self.fail, self.popped
        for symbol in (*word, self.END):
            while symbol not in following[node]:
                if symbol == self.END and not node:
                    return pieces
                pieces += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = following[node][symbol]
        while node:  # the end mark belongs to the last piece
            pieces += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return pieces


@lru_cache(maxsize=2)
def automaton(path: str) -> LongestMatch:
    """The automaton of a byte-level vocabulary file with end-of-word marks."""
    from stmtlens.llm.bpe import END, byte_letters

    letters = byte_letters()
    vocab = json.loads(Path(path).read_text(encoding="utf8"))["model"]["vocab"]
    plain = ((piece.removesuffix(END), piece.endswith(END)) for piece in vocab)
    return LongestMatch([(bytes(letters[c] for c in piece), end) for piece, end in plain if piece and set(piece) <= letters.keys()])


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_words and n_tokens: the greedy longest-match pieces of each text's words.

    A word is a run of non-blank characters with A-Z in lower case. `vocabulary` is the path of
    a word-level BPE file, `word_bpe_49k.json` in TOKENIZER_DIR by default, which every
    executor can open. A null or empty text has no words. Rows are counted one by one, so
    repeated or null ids are kept as they are; an empty table gives no rows.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    narrow = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = automaton(path).count
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"))
                code, distinct = pd.factorize(words.hashes())
                sample = np.zeros(len(distinct), np.int64)
                sample[code[::-1]] = np.arange(len(code))[::-1]
                raw = words.data.tobytes().lower()
                pieces = np.array([count(raw[a:b]) for a, b in zip(words.start[sample].tolist(), words.end[sample].tolist(), strict=True)], np.int64)
                total = np.concatenate([[0], np.cumsum(pieces[code])])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(total[words.first]))], ["doc_id", "n_words", "n_tokens"])

    return narrow.mapInArrow(run, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")


def document_token_counts(spark, sf_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
