"""Comparing texts within regions: what the searches for similar texts have in common.

A region is a set of texts that may be alike, named by one of them, its
leader. A text is told apart by a digest (``node``), so that copies count once
and documents with missing or shared ids do no harm. Regions are worked on in
tasks of bounded size, and what a task returns grows with its rows, not with
its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasworks.session import new_output_dir, shared_dir

MIX = np.uint64(0x9E3779B97F4A7C15)
PARTS = 1024  # of a table of counts, each added up in one place
WIDE = 4096  # columns of a table of sets that are multiplied at once
LEAF, PIVOTS = 256, 12  # sets compared directly; pivots of a larger part
ROUNDED = 1e-4  # how far a similarity of weighted sets may be off in single precision


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(words: list[str] | list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word sequences of a size, hashed and in order, and how often each occurs.

    Fewer words than that are one sequence; no words have none.
    """
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    found = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        found = mix(found) + hashed[i:i + len(found)]
    return np.unique(mix(found), return_counts=True)


def digest(text: Column) -> Column:
    """What tells a text apart from all others."""
    return F.unhex(F.md5(text.cast("binary")))


def feature_counts(texts: DataFrame, features: Callable[[str], np.ndarray], size: int) -> np.ndarray:
    """How many of all texts hold each feature, a number below ``size``; at last, the number of texts.

    ``texts`` has the column ``text`` only. The result has ``size`` + 1 numbers, whatever the input.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(size + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found[np.unique(features(text))] += 1
                found[-1] += 1
        yield pd.DataFrame({"part": range(PARTS), "counts": [x.tobytes() for x in np.array_split(found, PARTS)]})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"], strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"part": list(sums), "counts": [x.tobytes() for x in sums.values()]})

    types = "part int, counts binary"
    parts = texts.mapInPandas(count, types).repartition("part").mapInPandas(add_up, types).collect()
    return np.concatenate([np.frombuffer(counts, np.int64) for _, counts in sorted(parts)] or [np.zeros(size + 1, np.int64)])


def written(table: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from the shared folder."""
    path = new_output_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of the given nodes, each once."""
    # The nodes grow with the corpus, so they aren't broadcast even where a small corpus would allow it.
    return texts.select(digest(F.col("text")).alias("node"), "text").join(
        nodes.select("node").distinct().hint("merge"), "node", "left_semi").dropDuplicates(["node"])


def leaders(members: DataFrame, *key: str) -> DataFrame:
    """(leader, node) for all texts that share a key with others; the leader is the least node with that key."""
    shared = members.groupBy(*key).agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter(
        "leader < last").drop("last")
    return members.join(shared, [*key]).select("leader", "node").distinct()


def each_region(rows: DataFrame, key: list[str], work: Callable[[list], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``work`` to the list of rows of each key; it yields rows of the result."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flat = (row for batch in batches for row in batch.itertuples(index=False))
        found: list[tuple] = []
        for _, region in groupby(flat, key=lambda row: tuple(getattr(row, k) for k in key)):
            found.extend(work(list(region)))
            if len(found) > 5000:
                yield pd.DataFrame(found, columns=names)
                found = []
        yield pd.DataFrame(found, columns=names)

    return rows.repartition(*key).sortWithinPartitions(*key).mapInPandas(run, schema)


class Sets:
    """Sets of hashes, weighted or not, that are compared by multiplying tables of the elements they share."""

    def __init__(self, sets: list[np.ndarray], weights: list[np.ndarray] | None = None):
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        rows = np.repeat(np.arange(len(sets)), sizes)
        values = np.ones(len(rows)) if weights is None else np.concatenate([*weights, []])
        self.totals = np.bincount(rows, values, len(sets))
        _, place, times = np.unique(np.concatenate([*sets, np.array([], np.uint64)]), return_inverse=True, return_counts=True)
        shared = times > 1
        keep = shared[place]
        self.rows, self.columns = rows[keep], (np.cumsum(shared) - 1)[place[keep]]
        self.values, self.width = np.sqrt(values[keep]), int(shared.sum())
        self.rounded = 0 if weights is None else ROUNDED  # counts are exact

    def _table(self, chosen: np.ndarray, start: int, kind: type) -> np.ndarray:
        place = np.full(len(self.totals), -1)
        place[chosen] = np.arange(len(chosen))
        row, column = place[self.rows], self.columns - start
        keep = (row >= 0) & (column >= 0) & (column < WIDE)
        table = np.zeros((len(chosen), min(WIDE, self.width - start)), kind)
        table[row[keep], column[keep]] = self.values[keep]
        return table

    def similarity(self, x: np.ndarray, y: np.ndarray, kind: type = np.float32) -> np.ndarray:
        """Jaccard similarity of each set in ``x`` with each in ``y``, given by their numbers."""
        shared = np.zeros((len(x), len(y)))
        for start in range(0, self.width, WIDE):
            left = self._table(x, start, kind)
            shared += left @ (left if x is y else self._table(y, start, kind)).T
        return shared / np.maximum(self.totals[x][:, None] + self.totals[y][None] - shared, 1e-300)

    def links(self, least: float, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (x < y) with a similarity of ``least`` or more.

        One less the similarity is a metric. Many sets are divided by the
        nearest of some pivots. Whoever is nearest to a pivot at distance d has
        its partners within d + reach of it, so each set also joins the parts
        whose pivot is at most twice the reach farther away than its nearest.
        The parts are searched in the same way; where pivots don't divide, all
        are compared.
        """
        among = np.arange(len(self.totals)) if among is None else among
        if len(among) > LEAF:
            away = 1 - self.similarity(among, among[np.linspace(0, len(among) - 1, PIVOTS).astype(int)])
            inside = away <= away.min(1, keepdims=True) + 2 * (1 - least) + 2 * self.rounded + 1e-6
            if inside.sum(0).max() < 0.7 * len(among):
                parts = [self.links(least, among[inside[:, i]]) for i in range(PIVOTS)]
                pairs = np.unique(np.concatenate([x * len(self.totals) + y for x, y in parts]))
                return pairs // len(self.totals), pairs % len(self.totals)
        similar = self.similarity(among, among)
        close = np.flatnonzero((np.abs(similar - least) < self.rounded).any(1))
        if len(close):  # to the threshold, so that rounding would decide
            exact = among[close]
            similar[np.ix_(close, close)] = self.similarity(exact, exact, np.float64)
        x, y = np.nonzero(np.triu(similar >= least - 1e-9, 1))
        return among[x], among[y]


def least_reached(x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` things, the least one that it is linked to, also through others."""
    label = np.arange(size)
    while True:
        before = label.copy()
        np.minimum.at(label, x, before[y])
        np.minimum.at(label, y, before[x])
        label = label[label]
        if (label == before).all():
            return label


def components(links: DataFrame) -> DataFrame:
    """The least node (``b``) of each linked node's component; ``links`` holds pairs with a > b."""
    shared_dir(links.sparkSession)
    edges, before = links.select("a", "b").distinct().checkpoint(), None
    while True:
        # Larger neighbours are hung on a node's least neighbour, then smaller ones, until nothing moves.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        hung = larger.join(least, "a")
        edges = hung.select("a", F.col("least").alias("b")).union(
            hung.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct().checkpoint()
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return edges
        before = state
