"""Benchmark items in training documents, also when they were edited.

Rare word pairs lead from a passage to the items that it may hold. An item and
a passage that share one are aligned by words (Smith-Waterman), and the share
of the item that the alignment recovers is its score.

No match is missed for want of a pair. Let an item have n words and a match
score at least T, with 2 for each word found and -1 for each one changed, left
out or put in. Of the item's neighbouring words, at least (2 T - n - 3) / 3
pairs then stand in the passage with one word between them at most. All pairs
but one fewer than that are seeds, and the ones left out are those that most
items have. The words that a passage shares with an item, and which of them
stand side by side, then bound the score from above and spare most alignments.

A benchmark is compared in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
FEWEST = 3  # words that a match is worth at least
PIECE = 1000  # words of a document compared at once, besides what pieces share
BLOCK = 4_000_000  # characters of benchmark text compared at once
MATCH, MISMATCH, GAP = 2, -1, -1


class Items:
    """A block of benchmark items, with their words by number."""

    def __init__(self, rows: list[tuple[int, str]], least: float):
        self.numbers: dict[str, int] = {}
        words = [(item, np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall(
            (text or "").lower())], np.int64)) for item, text in rows]
        self.words = [(item, own) for item, own in words if len(own) >= FEWEST]
        self.base = len(self.numbers) + 1
        self.whole = np.array([MATCH * len(own) for _, own in self.words], np.int64)  # scores of unchanged items
        # All items in a row, with a 0 after each.
        self.row = np.concatenate([np.array([], np.int64), *(np.append(own, 0) for _, own in self.words)])
        self.pairs = self.row * self.base + np.append(self.row[1:], 0)
        self.sizes = self.whole // MATCH + 1
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.seeds, self.first, self.holders = self._index(least)

    def _index(self, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rarer word pairs in order, where the items of each begin, and these items."""
        at = np.flatnonzero(self.pairs % self.base * self.row)  # not the last words of items
        pairs, owner = self.pairs[at], np.repeat(np.arange(len(self.sizes)), self.sizes)[at]
        _, same, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        order = np.lexsort((-counts[same], owner))  # each item's pairs, the commonest first
        enough = np.maximum(MATCH * FEWEST, (self.whole * least).astype(np.int64))
        surest = -((self.sizes + 2 - 2 * enough) // 3)  # pairs that every match has
        rank = np.arange(len(at)) - (self.starts - 2 * np.arange(len(self.sizes)))[owner]
        kept = order[rank >= surest[owner] - 1]
        kept = kept[np.argsort(pairs[kept], kind="stable")]
        seeds, first = np.unique(pairs[kept], return_index=True)
        return seeds, np.append(first, len(kept)), owner[kept]

    def read(self, text: str | None) -> np.ndarray:
        """The numbers of a text's words; 0 for words that no item has."""
        return np.array([self.numbers.get(w, 0) for w in WORD.findall((text or "").lower())], np.int64)

    def enough(self, scores: np.ndarray, items: np.ndarray | slice, least: float) -> np.ndarray:
        """Which scores are a match for their items."""
        return (scores >= MATCH * FEWEST) & (scores / self.whole[items] >= least)

    def seeded(self, passage: np.ndarray) -> np.ndarray:
        """The places in ``words`` of all items that share a seed with the passage."""
        near = np.unique(np.concatenate([passage[:-gap] * self.base + passage[gap:] for gap in (1, 2)]))
        at = np.searchsorted(self.seeds, near)
        found = at[np.append(self.seeds, -1)[at] == near]
        return np.unique(self.holders[_ranges(self.first[found], self.first[found + 1] - self.first[found])])

    def candidates(self, passage: np.ndarray, least: float) -> np.ndarray:
        """The places in ``words`` of all items that may match the passage."""
        items = self.seeded(passage)
        if not len(items):
            return items
        there = np.zeros(self.base, bool)
        there[passage] = True
        there[0] = False
        at, ends = _ranges(self.starts[items], self.sizes[items]), np.cumsum(self.sizes[items])
        held = there[self.row[at]]
        # Neighbours in the item that are never neighbours in the passage have a gap between them.
        beside = np.sort(passage[:-1] * self.base + passage[1:])
        pairs = self.pairs[at]
        split = np.ones(len(at), bool)
        if len(beside):
            split = beside[np.minimum(np.searchsorted(beside, pairs), len(beside) - 1)] != pairs
        gains = np.where(held, MATCH, max(MISMATCH, GAP))
        gains[1:] += GAP * (held[:-1] & held[1:] & split[:-1])
        gains[ends - 1] = -self.whole[items]  # nothing carries over to the next item
        sums = np.cumsum(gains)
        bounds = np.maximum.reduceat(sums - np.minimum(np.minimum.accumulate(sums), 0), ends - self.sizes[items])
        return items[self.enough(bounds, items, least)]

    def matches(self, words: np.ndarray, least: float) -> Iterator[tuple[int, float, int]]:
        """Each item that a document holds, its score and where it ends."""
        shared = 3 * int(self.sizes.max())  # no match is longer, as each gap costs half a word
        step, found = max(PIECE, shared), {}
        for start in range(0, max(len(words) - shared, 1), step):
            passage = words[start:start + step + shared]
            for i in self.candidates(passage, least).tolist():
                score, end = align(self.words[i][1], passage)
                if self.enough(score, i, least) and score > found.get(i, (0, 0))[0]:
                    found[i] = score, start + end
        for i, (score, end) in found.items():
            yield self.words[i][0], score / int(self.whole[i]), end


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score, and where it ends in the passage."""
    places = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new - GAP * places) + GAP * places  # words left out of the passage
        if (top := int(row.argmax())) and row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _scan(texts: DataFrame, rows: list[tuple[int, str]], least: float, types: str) -> DataFrame:
    """Matches of one block of items with all documents."""
    items = texts.sparkSession.sparkContext.broadcast(Items(rows, least))
    if not items.value.words:
        return texts.sparkSession.createDataFrame([], types)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = items.value
        for batch in batches:
            found = [(key, *match) for key, text in zip(batch["id"], batch["text"], strict=True)
                     for match in own.matches(own.read(text), least)]
            yield pd.DataFrame(found, columns=["id", "item", "score", "end_word"])

    return texts.mapInPandas(find, types)


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.5, key: str = "doc_id",
               text: str = "text", item: str = "item_id") -> DataFrame:
    """Pairs of documents and the benchmark items that they contain: (key, item, score, end_word).

    ``score`` is 1 for an item word for word and falls with each word changed,
    left out or put in; ``end_word`` counts the document's words up to the end
    of the match. Case and punctuation don't matter. A match is worth three
    words or more, so shorter items, null texts and empty texts match nothing.
    Repeated rows each give their own pairs. ``least`` is 0.5 or more: below
    that, a match need not have any two neighbouring words of its item.
    """
    if least < 0.5:
        raise ValueError("least must be 0.5 or more")
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).filter("item is not null")
    types = f"id {texts.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, " \
            "score double, end_word long"
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK + 1
    found = [_scan(texts, [tuple(row) for row in items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).collect()],
                   least, types) for i in range(blocks)]
    return reduce(DataFrame.union, found).withColumnsRenamed({"id": key, "item": item})
