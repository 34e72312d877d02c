"""The exact similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gasworks.llm import jaccard_join
from gasworks.llm.regions import Sets

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "Word"), (4, "word"), (5, "two words"), (6, "TWO\x0bwords"), (7, "a\xa0b"),
       (None, "word"), (8, "é " * 20_000)]


def plain(rows, least):
    """Sets of word triples, all pairs compared."""
    def lower(text):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")

    sets = []
    for _, text in rows:
        for space in "\t\n\x0b\x0c\r":
            text = (text or "").replace(space, " ")
        words = [w for w in lower(text).split(" ") if w]
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= round(100 * least) * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [min((rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None), default=None)
           for i in range(len(rows))]
    return [(row[0], len(own), found, n) for row, own, found, n in zip(rows, sets, ids, links, strict=True)]


@pytest.mark.parametrize("block", [1000, 25])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng = random.Random(3)
    base = [f"w{rng.randrange(900)}" for _ in range(120)]
    rows = list(ODD)
    for i in range(120):  # a family around one text, some of it within reach of each other
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(40)}"
        rows.append((100 + i, " ".join(words)))
    for i in range(150):  # short texts of few words
        rows.append((300 + i, " ".join(rng.choice("abcd") for _ in range(rng.randrange(14)))))
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("mine"))
    found = jaccard_join.link_similar(frame).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain(rows, 0.9), key=repr)
    assert jaccard_join.link_similar(frame.limit(0)).count() == 0


def test_pivots_miss_no_link():
    rng = np.random.default_rng(4)
    centres = [rng.choice(10**6, 60, replace=False) for _ in range(30)]
    sets = []
    for i in range(900):
        own = centres[i % 30].copy()
        own[rng.integers(0, 60, rng.integers(0, 5))] = rng.integers(10**6, 10**9)
        sets.append(np.unique(own).astype(np.uint64))
    compared = Sets(sets)
    everyone = np.arange(len(sets))
    x, y = np.nonzero(np.triu(compared.similarity(everyone, everyone) >= 0.9, 1))
    assert len(x) > 1000
    assert set(zip(*map(np.ndarray.tolist, compared.links(0.9)))) == set(zip(x.tolist(), y.tolist()))
