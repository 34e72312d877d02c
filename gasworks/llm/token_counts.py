"""Token counts under a unigram model, scored once for each prefix that words share.

The best split of a word into vocabulary pieces is found from left to right:
the score of a prefix is the best score of a shorter prefix plus that of the
piece between them. Words with a common beginning share these prefixes, so
each worker inserts its distinct words in a trie whose nodes keep the score
and the number of pieces; a word's count stands at its last node.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from math import inf, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIE_NODES = 500_000  # nodes a worker keeps before it starts a new trie


def rank_file(folder: str | None = None) -> str:
    """The byte vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def zipf_scores(ranks: str) -> dict[bytes, float]:
    """Log-probability of each piece by Zipf's law over its rank in the vocabulary."""
    pieces = {base64.b64decode(piece): int(rank) for piece, rank in map(str.split, ranks.splitlines())}
    total = sum(1 / (rank + 1) for rank in pieces.values())
    return {piece: -log((rank + 1) * total) for piece, rank in pieces.items()}


class CountTrie(dict):
    """Number of pieces of each word with a space before it, computed when first asked for."""

    def __init__(self, scores: dict[bytes, float]):
        # Ends of pieces that aren't pieces themselves tell when to stop looking further back.
        self.endings = {piece[i:]: -inf for piece in scores for i in range(1, len(piece))} | scores
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.children: dict[int, int] = {}
        self.score, self.pieces = [0.0], [0]

    def __missing__(self, word: str) -> int:
        data, path, node = b" " + word.encode(), [0], 0
        for end, byte in enumerate(data, 1):
            edge = node << 8 | byte
            node = self.children.get(edge)
            if node is None:
                node = self.children[edge] = len(self.score)
                self._add_node(data, path, end)
            path.append(node)
        self[word] = self.pieces[node]
        return self.pieces[node]

    def _add_node(self, data: bytes, path: list[int], end: int) -> None:
        """Score the prefix data[:end], whose shorter prefixes are the nodes of ``path``."""
        best, before = -inf, 0
        for start in range(end - 1, -1, -1):
            last = self.endings.get(data[start:end])
            if last is None:
                break
            if (score := self.score[path[start]] + last) > best:
                best, before = score, path[start]
        self.score.append(best)
        self.pieces.append(self.pieces[before] + 1)


@lru_cache(1)
def _trie(ranks: str) -> CountTrie:
    return CountTrie(zipf_scores(ranks))


def count_tokens(documents: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` of each whole text.

    Words are separated by white space, and one space before each belongs to
    it. Of equally good splits the one with the shorter last piece counts. A
    null or empty text has none. Input columns with these names are replaced.
    """
    with open(path, encoding="ascii") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())  # as large as the vocabulary

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = _trie(ranks.value)
        for batch in batches:
            rows = []
            for value in batch:
                words = (value or "").split()
                rows.append((len(words), sum(map(trie.__getitem__, words))))
                if len(trie.score) > TRIE_NODES:
                    trie.forget()
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    found = documents.withColumn("_counts", counts(text))
    return found.withColumns({c: F.col("_counts")[c] for c in ("n_words", "n_tokens")}).drop("_counts")
