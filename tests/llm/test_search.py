"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gasworks.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain(documents, queries, k):
    """Every document scored for every query."""
    counts = [Counter(TERM.findall(lower(text))) for _, text in documents]
    size = [sum(own.values()) for own in counts]
    n, length = sum(x > 0 for x in size), sum(size)
    holding = Counter(term for own in counts for term in own)
    result = []
    for item, text in queries:
        scores = []
        for (key, _), own, words in zip(documents, counts, size, strict=True):
            m = 50 + 50 * words * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (
                1_000_000_000 * own[t] // (1000 * own[t] + 20 * m)) for t in set(TERM.findall(lower(text))) if own[t])
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        result += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scores)[:k], 1)]
    return result


@pytest.mark.parametrize(("block", "span", "shard"), [(128, 8192, 65_536), (4, 16, 300)])
def test_results_equal_scoring_every_document(spark, monkeypatch, block, span, shard):
    for name, value in (("BLOCK", block), ("SPAN", span), ("SHARD", shard)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)] + ["É", "don't", "A1-b2", "x_y", "漢字", "\x00"]
    odds = [1 / (i + 1) for i in range(len(words))]
    documents = [(1, None), (2, ""), (3, "..."), (4, "w0"), (4, "w0"), (None, "w1 w1"), (2**60 + 1, "w5 " * 3000)]
    documents += [(10 + i, " ".join(rng.choices(words, odds, k=rng.randrange(60)))) for i in range(1500)]
    queries = [(1, None), (2, ""), (3, "absent"), (4, "W0"), (5, "w0 w0 w7"), (None, "É don't x_y"), (7, "w5")]
    queries += [(10 + i, " ".join(rng.choices(words, k=rng.randrange(1, 20)))) for i in range(40)]
    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("mine"))
    asked = spark.createDataFrame(queries + queries[4:6], "item_id long, text string")
    found = search.search(frame, asked, 20).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain(documents, queries, 20), key=repr)
    assert search.search(frame.limit(0), asked).count() == search.search(frame, asked.limit(0)).count() == 0


def test_few_blocks_are_read_for_common_terms():
    rng = random.Random(7)
    import numpy as np
    import pyarrow as pa

    own = [[0] * (1 + (rng.random() < 0.01)) + [1] * (rng.random() < 0.003) for _ in range(50_000)]
    row = search._shard(pa.array(range(len(own))), np.full(len(own), 10), np.repeat(np.arange(len(own)), [len(x) for x in own]),
                        np.array([t for x in own for t in x]))
    row = {c: pa.array(x) if c == "blocks" else np.array(x) for c, x in row.items() if c != "keys"}
    shard = search.Shard(row, np.array([1, 5000]), len(own), 10 * len(own))
    assert len(shard.best(np.array([0, 1]), 10)[0]) == 10
    common = shard.where[0][1] - shard.where[0][0]
    assert len([n for n in shard.read if n < common]) < 0.7 * common
