"""Groups of near-copies against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from gasworks.llm import near_copies


def weighted_similarities(texts):
    """Weighted Jaccard similarity of all pairs of texts, by counting words in plain Python."""
    sets = [Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4)) for words in map(str.split, texts)]
    held = Counter(shingle for own in sets for shingle in own)
    weight = {s: 1 + np.log((len(texts) + 1) / (n + 1)) for s, n in held.items()}
    total = [sum(n * weight[s] for s, n in own.items()) for own in sets]
    for i, a in enumerate(sets):
        for j in range(i):
            if shared := sum(min(n, sets[j][s]) * weight[s] for s, n in a.items() if s in sets[j]):
                yield i, j, shared / (total[i] + total[j] - shared)


@pytest.mark.parametrize("piece", [1000, 40])
def test_nine_of_ten_links_are_found_and_no_others(spark, monkeypatch, piece):
    monkeypatch.setattr(near_copies, "PIECE", piece)
    rng = random.Random(5)
    texts = []
    for size in [150] + 150 * [3]:  # one large family, many small ones
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(60, 200))]
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = {r["doc_id"]: r["group"] for r in near_copies.group_near_copies(frame).collect()}
    links = [(i, j) for i, j, similarity in weighted_similarities(texts) if similarity >= 0.8]
    found = sum(group[i] == group[j] for i, j in links)
    assert len(links) > 1000 and found >= 0.9 * len(links)
    # Groups never go beyond what links reach (some room for features that share a number).
    label = list(range(len(texts)))
    for i, j, similarity in weighted_similarities(texts):
        if similarity >= 0.79 and label[i] != label[j]:
            old, new = label[i], label[j]
            label = [new if x == old else x for x in label]
    assert all(label[i] == label[g] for i, g in group.items())


def barely_linked_pairs(spark):
    """Texts of which each second one holds the one before, and the even ids of those that are alike enough."""
    rng = random.Random(8)
    pairs = [[f"w{rng.randrange(10**7)}" for _ in range(73)] for _ in range(6000)]
    texts = [" ".join(words[:60 + 13 * j]) for words in pairs for j in range(2)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rare = near_copies.rarity(frame.select("text"))
    weights = [rare[near_copies.shingles(text)[0] % np.uint64(near_copies.FEATURES)].sum() for text in texts]
    return frame, [i for i in range(0, len(texts), 2) if weights[i] >= 0.8001 * weights[i + 1]]


def test_no_link_is_missed(spark):
    """Each text has one near-copy, barely alike enough; sampling alone misses some of them."""
    frame, linked = barely_linked_pairs(spark)
    group = {r["doc_id"]: r["group"] for r in near_copies.group_near_copies(frame).collect()}
    assert len(linked) > 5900 and [i for i in linked if group[i] != group[i + 1]] == []


def test_only_one_of_each_linked_pair_is_kept(spark):
    frame, linked = barely_linked_pairs(spark)
    kept = {r["doc_id"] for r in near_copies.keep_one(frame).select("doc_id").collect()}
    assert len(linked) > 5900 and [i for i in linked if i not in kept or i + 1 in kept] == []


def test_the_second_search_is_complete_in_large_families(spark, monkeypatch):
    """Each text is alike only with its neighbours in a row of texts; the first search is left without any rows."""
    pieces = near_copies._pieces
    monkeypatch.setattr(near_copies, "PIECE", 5)
    monkeypatch.setattr(near_copies, "_pieces", lambda members, nodes: pieces(members, nodes).filter("false"))
    rng = random.Random(9)
    words = [f"w{rng.randrange(10**7)}" for _ in range(1100)]
    rows = [(i, " ".join(words[5 * i:5 * i + 100])) for i in range(200)]
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 200 and {r["group"] for r in found} == {0}


def test_texts_exactly_at_the_threshold_are_linked(spark):
    """A word repeated makes one shingle that occurs 4k and 5k times, so each pair has a similarity of exactly 0.8."""
    texts = [" ".join([f"w{k}"] * (times * k + 4)) for k in range(1, 38) for times in (4, 5)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in near_copies.keep_one(frame).collect()} == set(range(0, len(texts), 2))


def test_long_texts_that_differ_are_not_compared():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 2**64, 4000, np.uint64) for _ in range(20)]
    texts.append(np.append(texts[0], rng.integers(0, 2**64, 200, np.uint64)))  # longer, with more bins
    shares = [near_copies.binned(x, np.ones(len(x))) for x in texts]
    assert len(shares[0]) < len(shares[-1])
    region = [Row(leader=b"", low=0, high=0, node=i, first=bytes([i]), total=float(len(x)), bins=bins.tobytes())
              for i, (x, bins) in enumerate(zip(texts, shares, strict=True))]
    assert [node for *_, node in near_copies._maybe_linked(0.8)(region)] == [0, 20]
