"""Quality of documents by weak supervision: rules vote, and a model weighs the votes.

Each rule calls a text good or bad, or abstains. Nobody says which rules are
right. Expectation-maximisation estimates from their agreement how often each
rule gives each vote on good and on bad texts, over the counts of all vote
patterns in the corpus. A document's votes then give the probability that it
is good, which replaces a filter that demands that every rule is passed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WINDOW = 5  # words; a window found again counts as repetition
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_plain_words")
GOOD, ABSTAIN, BAD = 1, 0, -1
VOTES = (GOOD, ABSTAIN, BAD)
# What the rules' votes are taken to be before any are seen: shares of GOOD, ABSTAIN and BAD on good and on bad texts.
EXPECTED = np.array([[0.60, 0.38, 0.02], [0.35, 0.35, 0.30]])
EXPECTED_BAD, WEIGHT = 0.1, 0.05  # expected share of bad texts; weight of these expectations against all documents
ROUNDS = 100


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """How many words lie in a window of consecutive words that occurs twice or more."""
    if len(words) <= window:
        return 0
    seen: dict[str, int] = {}
    ids = np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, len(words))
    size = len(words) - window + 1
    keys = ids[:size]
    for i in range(1, window):
        # Pairs are numbered afresh each time, so that the numbers stay small and exact.
        keys = np.unique(keys * len(seen) + ids[i:i + size], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(keys)[keys] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def _measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), sum(map(str.isalpha, (w.strip(".,;:!?()'\"-") for w in words))))


def _measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([_measure(x) for x in texts], columns=list(MEASURES))


def rule_votes(of: Column) -> list[Column]:
    """What each rule says about a text with the given measures."""
    words = F.greatest(of["n_words"], F.lit(1))

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    length, symbols = of["word_chars"] / words, of["n_symbols"] / words
    again, lines, plain = of["n_repeat_words"] / words, of["n_dup_lines"] / F.greatest(
        of["n_lines"], F.lit(1)), of["n_plain_words"] / words
    return [
        vote(of["n_words"] < 20, of["n_words"] >= 50),
        vote((length < 2.5) | (length > 15), length.between(3.5, 10)),
        vote(symbols > 0.1, symbols < 0.01),
        vote(again > 0.15, again < 0.02),
        vote(lines > 0.3, (lines == 0) & (of["n_lines"] > 2)),
        vote(plain < 0.7, plain > 0.95),
    ]


def fit_votes(patterns: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Log-odds of a good text, and for each rule and vote what it adds to them.

    ``patterns`` has a row of votes (as places in VOTES) for each pattern,
    ``counts`` how many documents have it. A GOOD vote never lowers the odds
    and a BAD vote never raises them.
    """
    rules, total = patterns.shape[1], max(counts.sum(), 1)
    shares = np.repeat(EXPECTED[None], rules, 0)
    prior = np.array([1 - EXPECTED_BAD, EXPECTED_BAD])
    for _ in range(ROUNDS):
        log_p = np.log(prior)[None] + sum(np.log(shares[j][:, patterns[:, j]].T) for j in range(rules))
        part = np.exp(log_p - log_p.max(1, keepdims=True))
        part *= (counts / part.sum(1))[:, None]
        extra = WEIGHT * total
        prior = (part.sum(0) + extra * np.array([1 - EXPECTED_BAD, EXPECTED_BAD])) / (total + extra)
        for j in range(rules):
            seen = np.stack([part[patterns[:, j] == v].sum(0) for v in range(len(VOTES))], 1)
            shares[j] = (seen + extra * EXPECTED) / (seen.sum(1, keepdims=True) + extra)
    odds = np.log(shares[:, 0] / shares[:, 1])
    odds[:, 0], odds[:, 2] = np.maximum(odds[:, 0], 0), np.minimum(odds[:, 2], 0)
    return float(np.log(prior[0] / prior[1])), odds


def judge(documents: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Add the measures of each whole text, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the probability that the text is good. A text fails the
    base test with fewer than 10 words, or if over a fifth of its words lie in
    repeated windows; it is kept if it passes and its quality is ``least`` or
    more. A null or empty text has no words. Input columns with these names
    are replaced.
    """
    measures = F.pandas_udf(_measures, ", ".join(f"{name} long" for name in MEASURES))
    measured = documents.withColumn("_measures", measures(text))
    votes = F.array(*rule_votes(F.col("_measures")))
    # There are at most three votes to the power of the number of rules, however many documents.
    seen = measured.groupBy(votes.alias("votes")).count().collect()
    places = {vote: i for i, vote in enumerate(VOTES)}
    rules = len(rule_votes(F.col("_measures")))
    patterns = np.array([[places[v] for v in row["votes"]] for row in seen], int).reshape(len(seen), rules)
    start, odds = fit_votes(patterns, np.array([row["count"] for row in seen], float))
    added = [
        F.when(vote == GOOD, float(good)).when(vote == BAD, float(bad)).otherwise(float(none))
        for vote, (good, none, bad) in zip(rule_votes(F.col("_measures")), odds, strict=True)]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("quality", 1 / (1 + F.exp(-reduce(Column.__add__, added, F.lit(start)))))
            .withColumns({name: F.col("_measures")[name] for name in MEASURES}).drop("_measures")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))
