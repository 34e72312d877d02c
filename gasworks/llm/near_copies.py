"""Grouping near-copies by weighted MinHash over TF-IDF shingles.

A text is a weighted set of its five-word shingles: how often each occurs,
times how rare it is in the corpus. Improved consistent weighted sampling
draws from each set so that two sets yield the same sample as often as they
are alike. Texts that agree on all samples of a band meet in a bucket, and the
weighted Jaccard similarity of the texts themselves decides whether they are
linked. Linked texts form a group.

A bucket can hold a large part of the corpus. Buckets with the same least text
are one region around it. A region is divided by single samples, on which
near-copies mostly agree, and what is still large is cut into pieces. Each
piece is compared in itself and with the text that the region is named by, so
the work grows with the rows of a region and not with its pairs.

Sampling and dividing can miss a link, so a second search completes the groups.
Each text names its rarest shingles, just so many that all others together
weigh too little for a link. Linked texts therefore name a shingle in common.
Where texts of different groups do so, weights in a few bins tell which of them
can be alike, and these are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasworks.llm import regions
from gasworks.llm.regions import Sets, components, digest, each_region, feature_counts, least_reached, texts_of, written
from gasworks.llm.regions import mix as _mix

SHINGLE = 5
BANDS, ROWS = 10, 3  # texts with a similarity of 0.8 miss each other in one of 1,000 pairs
FEATURES = 1 << 18  # shingles are counted by hash, as in Spark's HashingTF
PARTED_BY = 3  # samples that divide a large region, one after the other
PIECE = 1000  # texts compared in one task, about
BINS, MOST_BINS, FILLED = 64, 2048, 8  # of a short text, of a long one, and shingles in a bin at which bins are doubled
ROWS_AT_ONCE = 500  # texts whose samples a worker holds before it hands them on
SLOTS = 1 << 20  # of a table that tells most texts without open comparisons
MIX = regions.MIX


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text and how often each occurs; a shorter text is one shingle."""
    return regions.shingles(text.split(), SHINGLE)


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FEATURES)).astype(np.int64)


@lru_cache(1)
def _gamma() -> np.ndarray:
    return np.random.default_rng(5).gamma(2.0, 1.0, 1 << 16)


def samples(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One consistent weighted sample of a set for each row of each band."""
    low, best = np.full(BANDS * ROWS, np.inf), np.zeros(BANDS * ROWS, np.uint64)
    salts = _mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * MIX)
    for i in range(0, len(hashes), 20_000):
        some = hashes[i:i + 20_000, None]
        draws = _mix(some ^ salts)
        r, c, shift = (_gamma()[draws & np.uint64(0xFFFF)], _gamma()[(draws >> np.uint64(16)) & np.uint64(0xFFFF)],
                       ((draws >> np.uint64(32)) & np.uint64(0xFFFF)) / 65536)
        level = np.floor(np.log(weights[i:i + 20_000, None]) / r + shift)
        value = np.log(c) - r * (level - shift + 1)
        first = value.argmin(0)
        own = value[first, np.arange(len(salts))]
        taken = _mix(some[first, 0] + level[first, np.arange(len(salts))].astype(np.int64).view(np.uint64))
        best, low = np.where(own < low, taken, best), np.minimum(own, low)
    return best


def rarity(texts: DataFrame) -> np.ndarray:
    """The weight of each hashed shingle by the number of all texts that hold it."""
    counts = feature_counts(texts, lambda text: _features(shingles(text)[0]), FEATURES)
    return (1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))).astype(np.float32)


def repeated(hashes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """One element for each occurrence, so that sets share as many as both have."""
    again = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    each = np.repeat(hashes, times)
    return np.where(again > 0, _mix(each + again.astype(np.uint64) * MIX), each)


def named(hashes: np.ndarray, times: np.ndarray, weights: np.ndarray, least: float) -> np.ndarray:
    """The rarest shingles of a text, so many that every text linked to it has one of them and names it too."""
    order = np.argsort(-weights, kind="stable")
    amounts = (times * weights)[order]
    rest = amounts.sum() - np.cumsum(amounts)
    return hashes[order[:np.count_nonzero(rest >= (least - 1e-6) * amounts.sum()) + 1]]


def binned(hashes: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """The share of a text's weight that falls into each bin.

    Long texts have more bins, a power of two: with many shingles in each, all long texts would look alike.
    """
    bits = BINS.bit_length() - 1
    while FILLED << bits < len(hashes) and 1 << bits < MOST_BINS:
        bits += 1
    return (np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), amounts, 1 << bits) / amounts.sum()).astype(np.float16)


def _pieces(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """(leader, part, piece, node): which texts are compared with each other."""
    sizes = members.groupBy("leader").agg(F.ceil(F.count("*") / PIECE).alias("parts"))
    parts = members.join(sizes, "leader").join(nodes.select("node", "samples"), "node").select(
        "leader", "node", F.explode(F.array_distinct(F.transform("samples", lambda x: F.pmod(x, F.col("parts"))))).alias("part"))
    sizes = parts.groupBy("leader", "part").agg(F.ceil(F.count("*") / PIECE).alias("pieces"))
    pieces = parts.join(sizes, ["leader", "part"]).select(
        "leader", "part", F.pmod(F.xxhash64("node"), "pieces").alias("piece"), "node")
    return pieces.union(pieces.withColumn("node", F.col("leader"))).distinct()


def _between_groups(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """(leader, low, high, node, first): texts that name the same shingle as one of another group, in pairs of blocks.

    Texts in the leader's group meet only those outside it, so a large group
    with few others around it isn't compared with itself again.
    """
    same = Window.partitionBy("shingle")
    members = nodes.select("node", F.explode("named").alias("shingle")).select(
        "node", F.min("node").over(same).alias("leader"), F.max("node").over(same).alias("last")).filter(
        "leader < last").select("leader", "node").distinct()
    members = members.join(groups.select(F.col("a").alias("node"), F.col("b").alias("first")), "node", "left").withColumn(
        "first", F.coalesce("first", "node"))
    members = members.join(members.filter("node = leader").select("leader", F.col("first").alias("main")), "leader").withColumn(
        "outside", F.col("first") != F.col("main"))
    sizes = members.groupBy("leader").agg(
        F.when(F.count("*") > PIECE, F.ceil(F.count_if(~F.col("outside")) / PIECE)).otherwise(0).cast("int").alias("inner"),
        F.ceil(F.count_if("outside") / PIECE).cast("int").alias("outer")).filter("outer > 0")
    outside, number = F.col("outside") | (F.col("inner") == 0), F.xxhash64("node")
    blocks = members.join(sizes, "leader").withColumn("block", F.when(
        outside, F.col("inner") + F.pmod(number, "outer")).otherwise(F.pmod(number, F.greatest("inner", F.lit(1)))).cast("int"))
    met = blocks.withColumn("other", F.explode(F.sequence(
        F.when(outside, 0).otherwise(F.col("inner")), F.col("inner") + F.col("outer") - 1)))
    return met.select("leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "first")


def _maybe_linked(least: float):
    """Whoever may be linked to a text of another group, judging by weights in bins."""
    reach = (1 - least) / (1 + least) + 1e-3  # with room for rounded shares

    def work(region: list) -> Iterator[tuple]:
        total = np.array([row.total for row in region])
        shares = [np.frombuffer(row.bins, np.float16) for row in region]
        width = np.fromiter(map(len, shares), np.int64, len(region))
        group = np.unique([row.first.hex() for row in region], return_inverse=True)[1]
        found = np.zeros(len(region), bool)
        for bins in np.unique(width):
            # Whoever has as many bins meets all that have as many or more, which are added up to as many.
            wide = np.flatnonzero(width >= bins)
            table = np.stack([shares[i].astype(np.float32).reshape(bins, -1).sum(1) for i in wide]) * total[wide, None]
            for i in np.flatnonzero(width[wide] == bins):
                own = total[wide[i]]
                near = np.flatnonzero((group[wide] != group[wide[i]]) & (np.abs(total[wide] - own) <= reach * (total[wide] + own)))
                alike = near[np.abs(table[near] - table[i]).sum(1) <= reach * (total[wide[near]] + own)]
                found[wide[alike]] = True
                found[wide[i]] |= len(alike) > 0
        for i in np.flatnonzero(found):
            yield region[i].leader, region[i].low, region[i].high, region[i].node

    return work


def _maybe_among(nodes: DataFrame) -> Callable[[Column], Column]:
    """A test for texts that are among the given nodes; few others pass it, and no text is moved for it."""
    def slot(node: bytes) -> int:
        return int.from_bytes(node[:4]) % SLOTS

    taken = nodes.sparkSession.sparkContext.broadcast(regions.feature_counts(
        nodes.select(F.col("node").alias("text")), lambda node: np.array([slot(node)]), SLOTS)[:-1] > 0)  # 1 MB

    def is_taken(values: pd.Series) -> pd.Series:
        return pd.Series([bool(taken.value[slot(node)]) for node in values], dtype=bool)

    return lambda text: F.pandas_udf(is_taken, "boolean")(digest(text))


def _texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of the given nodes, each once; hardly any other text is shuffled."""
    return texts_of(texts.filter(_maybe_among(nodes)(F.col("text"))), nodes)


def linked_texts(texts: DataFrame, least: float = 0.8) -> DataFrame:
    """(node, first) for each text that has near-copies: the least text of its group; both are digests."""
    rare = texts.sparkSession.sparkContext.broadcast(rarity(texts.select("text")))  # 1 MB

    def weigh(value: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, times = shingles(value)
        return hashes, times, rare.value[_features(hashes)].astype(float)

    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                yield signed(batch.iloc[i:i + ROWS_AT_ONCE])

    def signed(values: pd.Series) -> pd.DataFrame:
        keys, single, rarest, bins, totals = [], [], [], [], []
        for value in values:
            hashes, times, weights = weigh(value)
            rows = samples(hashes, times * weights).reshape(BANDS, ROWS)
            mixed = np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                mixed = _mix(mixed) + rows[:, i]
            keys.append(mixed.view(np.int64) if len(hashes) else [])
            single.append(rows[:PARTED_BY, 0].copy().view(np.int64))
            rarest.append(named(hashes, times, weights, least).view(np.int64) if len(hashes) else [])
            bins.append(binned(hashes, times * weights).tobytes() if len(hashes) else b"")
            totals.append(float((times * weights).sum()))
        return pd.DataFrame({"keys": keys, "samples": single, "named": rarest, "bins": bins, "total": totals})

    def compare(region: list) -> Iterator[tuple]:
        region.sort(key=lambda row: row.node)
        sets = [weigh(row.text) for row in region]
        x, y = Sets([repeated(hashes, times) for hashes, times, _ in sets],
                    [np.repeat(weights, times) for _, times, weights in sets]).links(least)
        for row, first in zip(region, least_reached(x, y, len(region)).tolist(), strict=True):
            if region[first].node < row.node:
                yield row.node, region[first].node

    nodes = written(texts.select(digest(F.col("text")).alias("node"), F.pandas_udf(
        sign, "keys array<long>, samples array<long>, named array<long>, bins binary, total double")("text").alias("signed")).groupBy("node").agg(
        F.first("signed").alias("signed")).select("node", "signed.*"), "signed")
    members = written(regions.leaders(nodes.select("node", F.posexplode("keys").alias("band", "key")), "band", "key"), "regions")
    links = each_region(_pieces(members, nodes).join(_texts_of(texts, members), "node"), ["leader", "part", "piece"], compare,
                        "a binary, b binary")
    groups = components(links)

    met = ["leader", "low", "high"]
    maybe = written(each_region(_between_groups(nodes, groups).join(nodes.select("node", "bins", "total"), "node"), met,
                                _maybe_linked(least), "leader binary, low int, high int, node binary"), "candidates")
    missed = each_region(maybe.join(_texts_of(texts, maybe), "node"), met, compare, "a binary, b binary")
    return components(groups.union(missed)).select(F.col("a").alias("node"), F.col("b").alias("first"))


def _grouped(documents: DataFrame, least: float, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Each document's (id, node), and each text's (node, first, id, copies): its group, least id and number of documents."""
    texts = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = texts.select("id", digest(F.col("text")).alias("node"))
    nodes = rows.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies")).join(
        linked_texts(texts.select("text"), least), "node", "left")
    return rows, nodes.withColumn("first", F.coalesce("first", "node"))


def group_near_copies(documents: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's group: (key, group), the least key of the texts that it is linked to.

    Equal texts are in one group, and so are texts linked by similarities of
    ``least`` or more. A null text counts as empty; all texts without words
    are alike only if they are equal. Each row of the input gives one row. Texts
    are told apart by themselves, so different texts that share a key stay in
    groups of their own; a group is named null only if none of it has a key.
    """
    rows, nodes = _grouped(documents, least, key, text)
    groups = nodes.join(nodes.groupBy("first").agg(F.min("id").alias("group")), "first").select("node", "group")
    return rows.join(groups, "node").select(F.col("id").alias(key), "group")


def keep_one(documents: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-copies, whole: that with the least key; one without a key if none has any."""
    _, nodes = _grouped(documents, least, key, text)
    nodes = written(nodes, "groups")
    groups = nodes.groupBy("first").agg(
        F.min(F.struct(F.isnull("id").alias("missing"), "id", "node")).alias("kept"), F.sum("copies").alias("size"))
    kept = groups.select(F.col("kept.id").alias("_kept_id"), F.col("kept.node").alias("_node"))
    # A document without copies stays where it is; only the others are shuffled to choose among them.
    whole = F.coalesce(F.col(text), F.lit(""))
    has_copies = _maybe_among(nodes.join(groups.filter("size > 1"), "first", "left_semi"))(whole)
    keyed = documents.filter(has_copies).withColumn("_node", digest(whole))
    chosen = keyed.join(kept, (keyed["_node"] == kept["_node"]) & keyed[key].eqNullSafe(kept["_kept_id"]), "left_semi")
    return documents.filter(~has_copies).union(chosen.dropDuplicates(["_node"]).drop("_node"))
