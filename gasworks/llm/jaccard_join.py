"""Linking all texts whose sets of word sequences are similar, without missing any.

One less the Jaccard similarity is a metric, so distances to a pivot tell which
texts can be near each other. Most texts share nothing and are all as far apart
as can be, where a pivot tells nothing. So a text first names its rarest word
sequences, just so many that a partner can't lack them all: as a text of their
own they would be within reach of every partner, by the triangle inequality.
Texts that name the same sequence are a region around one of them.

A region first compares counts of sequences in a few bins. The distance of two
counts is never above that of the texts, so whoever has no partner there leaves
the region. The others are compared through pivots, whose parts overlap by
twice the reach and are divided again (`regions.Sets.links`). A large region is
cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasworks.llm.regions import (
    Sets, components, digest, each_region, feature_counts, leaders, least_reached, shingles, texts_of, written,
)

SHINGLE = 3
FEATURES = 1 << 20  # sequences are counted by hash; the counts decide only which ones a text names
BINS = 256
BLOCK = 1000  # texts of a region that are compared in one task with as many others
REGION = ["leader", "low", "high"]


def word_set(text: str) -> np.ndarray:
    """Hashes of a text's distinct sequences of three words; A to Z count as a to z."""
    return shingles(text.encode().lower().split(), SHINGLE)[0]


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FEATURES)).astype(np.int64)


def named(own: np.ndarray, counts: np.ndarray, least: float) -> np.ndarray:
    """The rarest of a text's sequences, so many that every partner has one of them and names it too."""
    spare = len(own) - int(np.ceil(least * len(own) - 1e-9))
    return own[np.argsort(counts[_features(own)], kind="stable")[:spare + 1]]


def binned(own: np.ndarray) -> np.ndarray:
    """How many sequences fall into each bin, 255 at most."""
    return np.minimum(np.bincount((own >> np.uint64(56)).astype(np.int64), minlength=BINS), 255).astype(np.uint8)


def _in_blocks(regions: DataFrame) -> DataFrame:
    """Each text of a region once for each other block of the region, or once if it is the only one."""
    sizes = regions.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    others = regions.join(sizes, "leader").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return others.select("leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "block", "node")


def _maybe_linked(least: float):
    """Whoever may have a partner in the region, judging by size and bins."""
    def work(region: list) -> Iterator[tuple]:
        bins = np.stack([np.frombuffer(row.bins, np.uint8) for row in region]).astype(np.int16)
        size, block = np.array([row.n_shingles for row in region]), np.array([row.block for row in region])
        apart = region[0].low != region[0].high
        for i, row in enumerate(region):
            near = np.abs(size - size[i]) <= (1 - least) / (1 + least) * (size + size[i]) + 1e-6
            near[i] = False
            if apart:
                near &= block != block[i]
            near = np.flatnonzero(near)
            away = np.abs(bins[near] - bins[i]).sum(1)
            if (away <= (1 - least) / (1 + least) * (size[near] + size[i]) + 1e-6).any():
                yield row.leader, row.low, row.high, row.block, row.node

    return work


def _linked(least: float):
    """Each text's least partner, also through others, and how many documents it is linked to."""
    def work(region: list) -> Iterator[tuple]:
        region.sort(key=lambda row: row.node)
        x, y = Sets([word_set(row.text) for row in region]).links(least)
        if region[0].low != region[0].high:
            block = np.array([row.block for row in region])
            x, y = x[block[x] != block[y]], y[block[x] != block[y]]
        # Two texts can meet in several regions; the first of them counts the link.
        before = [{leader for leader in row.leaders if leader < row.leader} for row in region]
        new = np.fromiter((before[i].isdisjoint(before[j]) for i, j in zip(x.tolist(), y.tolist(), strict=True)), bool, len(x))
        copies = np.array([row.copies for row in region])
        links = np.bincount(x[new], copies[y[new]], len(region)) + np.bincount(y[new], copies[x[new]], len(region))
        for row, first, n in zip(region, least_reached(x, y, len(region)).tolist(), links.tolist(), strict=True):
            yield row.node, region[first].node, int(n)

    return work


def link_similar(documents: DataFrame, least: float = 0.9, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document (key, n_shingles, component_id, n_links), linked by a similarity of ``least`` or more.

    ``n_shingles`` is the number of distinct sequences of three words; fewer
    words are one sequence. ``component_id`` is the least key that can be
    reached by links, ``n_links`` the number of documents linked directly.
    A null text or one without words has no sequences and no links. Repeated
    rows are linked with each other; documents without a key name a component
    only if no other does. Other columns are left out.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = feature_counts(texts.select("text"), lambda text: _features(word_set(text)), FEATURES)
    counts = spark.sparkContext.broadcast(np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32))  # 4 MB

    def sign(values: pd.Series) -> pd.DataFrame:
        sets = [word_set(value) for value in values]
        return pd.DataFrame({"n_shingles": [len(own) for own in sets],
                             "named": [named(own, counts.value, least).view(np.int64) if len(own) else [] for own in sets],
                             "bins": [binned(own).tobytes() for own in sets]})

    signed = written(texts.select("id", digest(F.col("text")).alias("node"), F.pandas_udf(
        sign, "n_shingles long, named array<long>, bins binary")("text").alias("set")).select(
        "id", "node", "set.*"), "signed")
    nodes = written(signed.filter("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"),
        *[F.first(c).alias(c) for c in ("n_shingles", "named", "bins")]), "texts")

    regions = leaders(nodes.select("node", F.explode("named").alias("sequence")), "sequence")
    maybe = written(each_region(
        _in_blocks(regions).join(nodes.select("node", "n_shingles", "bins"), "node"), REGION, _maybe_linked(least),
        "leader binary, low int, high int, block int, node binary"), "candidates")
    compared = maybe.join(maybe.groupBy("node").agg(F.collect_set("leader").alias("leaders")), "node").join(
        nodes.select("node", "copies"), "node").join(texts_of(texts, maybe), "node")
    found = written(each_region(compared, REGION, _linked(least), "node binary, first binary, n_links long"), "links")

    reached = components(found.filter("first < node").select(F.col("node").alias("a"), F.col("first").alias("b")))
    named_by = nodes.select("node", "id", "copies").join(
        reached.select(F.col("a").alias("node"), F.col("b").alias("first")), "node", "left").withColumn(
        "first", F.coalesce("first", "node"))
    named_by = named_by.join(named_by.groupBy("first").agg(F.min("id").alias("component_id")), "first").join(
        found.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return signed.select("id", "node", "n_shingles").join(named_by, "node", "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
