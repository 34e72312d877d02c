"""Removing passages that documents share, word for word, with others or with themselves.

A passage is a window of consecutive words that also starts elsewhere. Windows
are compared by super-k-mers: the minimiser of a window is the least hash of
the shorter word sequences in it, neighbouring windows mostly share it, and
such a run of windows travels as one row, with a digest of each window, to the
bucket of its minimiser. Equal windows have equal minimisers, so sorting the
digests of a bucket finds them all. Minimisers that occur once in the corpus
have no repeated windows, and their runs never travel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasworks.llm.regions import written

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SEED = 8  # words whose hash can be a minimiser
BUCKET = 20_000  # super-k-mers; a minimiser with more of them is split
MIX = np.uint64(0x9E3779B97F4A7C15)
DIGEST = 16  # bytes
BUCKETS = ["minimiser", "parts", "part"]
TEXT = ["text_hash", "text_crc"]  # tell texts apart


def super_kmers(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimisers, first windows and numbers of windows of the runs that share a minimiser."""
    if len(words) < window:
        return np.array([], np.int64), np.array([], np.int64), np.array([], np.int64)
    seeds, size = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), 1
    while 2 * size <= min(SEED, window):
        mixed = (seeds ^ (seeds >> np.uint64(29))) * MIX
        seeds, size = mixed[:-size] + seeds[size:], 2 * size
    seeds = (seeds ^ (seeds >> np.uint64(32))) * MIX
    count = len(words) - window + 1
    least = np.arange(count)
    for i in range(0, count, 65_536):
        part = seeds[i:i + 65_536 + window - size]
        least[i:i + 65_536] += np.lib.stride_tricks.sliding_window_view(part, window - size + 1).argmin(1)
    starts = np.flatnonzero(np.diff(least, prepend=-1))
    return seeds[least[starts]].view(np.int64), starts, np.diff(starts, append=count)


def _kmer_columns(window: int):
    def find(texts: pd.Series) -> pd.DataFrame:
        # Splitting bytes knows no other white space than WORD does.
        found = [super_kmers(text.split(), window) for text in texts]
        return pd.DataFrame({name: [x[i] for x in found] for i, name in enumerate(("minimiser", "at", "n"))})

    return F.pandas_udf(find, "minimiser array<long>, at array<long>, n array<long>")


def window_digests(text: bytes, at: np.ndarray, n: np.ndarray, window: int) -> list[bytes]:
    """For each run of windows, given by its first and their number, the joined digests of its windows."""
    line = b" ".join(text.split())
    words = np.concatenate([[0], np.flatnonzero(np.frombuffer(line, np.uint8) == 32) + 1, [len(line) + 1]])
    starts, ends = words[:-window].tolist(), (words[window:] - 1).tolist()
    return [b"".join([xxhash.xxh3_128_digest(line[x:y]) for x, y in zip(starts[i:i + k], ends[i:i + k], strict=True)])
            for i, k in zip(at.tolist(), n.tolist(), strict=True)]


def _digests(window: int):
    def digests(texts: pd.Series, at: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([window_digests(*row, window) for row in zip(texts, at, n, strict=True)], dtype=object)

    return F.pandas_udf(digests, "array<binary>")


def _without(window: int):
    def remove(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts, ends in zip(texts, first, last, strict=True):
            words = kept = WORD.findall(text)
            if starts is not None:
                edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(ends + window, minlength=len(words) + 1)
                kept = list(compress(words, (np.cumsum(edges) == 0).tolist()))
            rows.append((len(words), len(words) - len(kept), " ".join(kept)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return F.pandas_udf(remove, "n_words long, n_removed long, kept string")


def _stretches(runs: pd.DataFrame) -> pd.DataFrame:
    """Of whole buckets: stretches of windows that occur again, and each different window of a split bucket.

    The latter have a ``digest``, and a place (``first``) if they are alone in their part.
    """
    size = np.fromiter(map(len, runs["digests"]), np.int64, len(runs)) // DIGEST
    row = np.repeat(np.arange(len(runs)), size)
    at = np.arange(len(row)) + np.repeat(runs["at"].to_numpy() - np.cumsum(size) + size, size)
    digests = np.frombuffer(b"".join(runs["digests"]), np.uint64).reshape(-1, 2)
    order = np.lexsort(digests.T)
    new = np.append(np.diff(digests[order], axis=0, prepend=0).any(1), True)
    new[0] = True
    again = np.empty(len(row), bool)
    again[order] = ~(new[:-1] & new[1:])

    follows = np.append(False, again[1:] & again[:-1] & (row[1:] == row[:-1]))
    opens, closes = np.flatnonzero(again & ~follows), np.flatnonzero(again & ~np.append(follows[1:], False))
    found = runs[TEXT].iloc[row[opens]].assign(first=at[opens], last=at[closes], digest=None)
    each = order[new[:-1]]
    each = each[runs["parts"].to_numpy()[row[each]] > 1]
    if not len(each):
        return found
    place = pd.array(at[each], "Int64")
    place[again[each]] = pd.NA
    return pd.concat([found, runs[TEXT].iloc[row[each]].assign(
        first=place, last=place, digest=[x.tobytes() for x in digests[each]])])


def _by_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply ``_stretches`` to rows in the order of their buckets, as many whole buckets at a time as have come."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        last = (batch[BUCKETS] == batch[BUCKETS].iloc[-1]).all(axis=1).to_numpy()
        if waiting and last.all() and (waiting[-1][BUCKETS].iloc[-1] == batch[BUCKETS].iloc[-1]).all():
            waiting.append(batch)
            continue
        yield _stretches(pd.concat([*waiting, batch[~last]]))
        waiting = [batch[last]]
    if waiting:
        yield _stretches(pd.concat(waiting))


def repeated_windows(keyed: DataFrame, window: int, key: str, text: Column) -> DataFrame:
    """For each text, the stretches (``first``, ``last``) of places where windows begin that also start elsewhere."""
    runs = written(keyed.select(*TEXT, _kmer_columns(window)(text.cast("binary")).alias("runs")).select(
        *TEXT, F.explode(F.arrays_zip("runs.minimiser", "runs.at", "runs.n")).alias("run")).select(*TEXT, "run.*"), "runs")
    # Read back as a table, so that Spark can split frequent minimisers in the join.
    shared = written(runs.groupBy("minimiser").agg(F.count("*").alias("times")).filter("times > 1").select(
        "minimiser", F.ceil(F.col("times") / BUCKET).cast("int").alias("parts")), "minimisers")
    wanted = runs.join(shared, "minimiser").groupBy(*TEXT).agg(
        F.collect_set(F.struct("minimiser", "at", "n", "parts")).alias("runs"))
    travelling = keyed.join(wanted, TEXT).select(*TEXT, key, F.explode(F.arrays_zip(
        "runs", _digests(window)(text.cast("binary"), "runs.at", "runs.n").alias("digests"))).alias("x")).select(
        *TEXT, "x.runs.minimiser", "x.runs.parts", F.pmod(F.xxhash64(key), "x.runs.parts").alias("part"), "x.runs.at", "x.digests")
    # Not written, so that the join with the stretches reuses the texts as they are shuffled here.
    found = travelling.repartition(*BUCKETS).sortWithinPartitions(*BUCKETS).mapInPandas(
        _by_bucket, "text_hash long, text_crc long, first long, last long, digest binary")
    # Windows alone in their part of a split bucket may have equals in other parts.
    place = F.struct(*TEXT, "first", "last")
    elsewhere = found.filter("digest is not null").groupBy("digest").agg(
        F.count("*").alias("in_parts"), F.collect_list(F.when(F.col("first").isNotNull(), place)).alias("alone")).filter("in_parts > 1")
    stretches = found.filter("digest is null").select(*TEXT, "first", "last").union(
        elsewhere.select(F.explode("alone").alias("place")).select("place.*"))
    return stretches.groupBy(*TEXT).agg(F.collect_set(F.struct("first", "last")).alias("_repeated"))


def remove_repeated(documents: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` of each whole text.

    Every word within a repeated window is removed, in all places; ``kept``
    holds the others, joined by one space. Repetition is judged on the texts
    as they come. A null or empty text has no words. Repeated rows repeat each
    other's windows. Input columns with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = documents.withColumns({"text_hash": F.xxhash64(whole), "text_crc": F.crc32(whole.cast("binary"))})
    joined = keyed.join(repeated_windows(keyed, window, key, whole), TEXT, "left")
    result = joined.withColumn("_result", _without(window)(whole, "_repeated.first", "_repeated.last"))
    return result.withColumns({c: F.col("_result")[c] for c in ("n_words", "n_removed", "kept")}).drop(
        "_result", "_repeated", *TEXT)
