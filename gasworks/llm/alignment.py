"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers divide the same bytes. Where tokens of both end at the same
byte, the text is cut into groups: the least runs of tokens on either side that
stand for the same bytes. The token ends of many texts form two sorted lists,
which are merged by merge path: binary searches along diagonals of the merge
divide it into pieces of equal work, however long a text is. Each piece finds
the ends that it holds twice, and an end that a boundary has separated is
stitched together afterwards.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from gasworks.llm.token_counts import rank_file

WORK = 1 << 16  # token ends in a piece of the merge
TEXT = 1 << 20  # characters that are aligned at once, about
#: How the byte vocabulary divides texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def piece_file() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Tokenizers:
    """A byte vocabulary (first) and a piece vocabulary (second), with the bytes of their tokens."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.first = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        pieces = self.second.id_to_piece(list(range(self.second.get_piece_size())))
        self.bytes_b = [bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        # Tokens as they are written out, followed by another of their side or not.
        self.names_a = np.array([b"%d%s" % (i, end) for i in range(len(self.bytes_a)) for end in (b",", b"|")], object)
        self.names_b = np.array([b"%d%s" % (i, end) for i in range(len(self.bytes_b)) for end in (b",", b";")], object)

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Both sides' tokens of each text with a space before it; none where either side changes the text."""
        all_a = [self.first.encode_ordinary(" " + text) if text else [] for text in texts]
        all_b = self.second.encode([text or "" for text in texts], num_threads=1)
        for i, text in enumerate(texts):
            whole = f" {text}".encode() if text else b""
            if (b"".join(map(self.bytes_a.__getitem__, all_a[i])) != whole
                    or b"".join(map(self.bytes_b.__getitem__, all_b[i])) != whole):
                all_a[i], all_b[i] = [], []
        return all_a, all_b

    def possible_pairs(self) -> np.ndarray:
        """Codes of all pairs of tokens that can end together, in order.

        The shorter token's bytes must be the end of the longer one's, so
        there are at most about as many pairs as the vocabularies have bytes.
        """
        ids_a, ids_b = defaultdict(list), defaultdict(list)
        for ids, tokens in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            for i, token in enumerate(tokens):
                ids[token].append(i)
        longer_a = (a * len(self.bytes_b) + b for a, token in enumerate(self.bytes_a) for start in range(len(token))
                    for b in ids_b.get(token[start:], ()))
        longer_b = (a * len(self.bytes_b) + b for b, token in enumerate(self.bytes_b) for start in range(len(token))
                    for a in ids_a.get(token[start:], ()))
        return np.unique(np.fromiter((code for codes in (longer_a, longer_b) for code in codes), np.int64))


def diagonals(a: np.ndarray, b: np.ndarray, work: int) -> np.ndarray:
    """How many of ``a`` come first in each piece's start when both are merged, ``work`` numbers a piece."""
    ends = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(ends - len(b), 0), np.minimum(ends, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        early = np.zeros(len(ends), bool)
        early[open_] = a[middle[open_]] <= b[(ends - middle - 1)[open_]]  # equal ones: that of ``a`` first
        low, high = np.where(open_ & early, middle + 1, low), np.where(open_ & ~early, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """Places in two rising lists that hold the same number."""
    cuts = diagonals(a, b, work)
    other = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b)) - cuts
    in_a, in_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, end_i, j, end_j in zip(cuts.tolist(), cuts[1:].tolist(), other.tolist(), other[1:].tolist(), strict=False):
        if i and j < end_j and a[i - 1] == b[j]:  # the boundary before this piece lies between the two
            in_a.append(np.array([i - 1]))
            in_b.append(np.array([j]))
        at = np.searchsorted(b[j:end_j], a[i:end_i])
        same = np.flatnonzero(at < end_j - j)
        same = same[b[j + at[same]] == a[i + same]]
        in_a.append(i + same)
        in_b.append(j + at[same])
    return np.concatenate(in_a), np.concatenate(in_b)


def align(tokenizers: Tokenizers, texts: list[str | None]) -> pd.DataFrame:
    """Token counts, groups and linked pairs of each text."""
    all_a, all_b = tokenizers.encode(texts)
    n_a, n_b = np.array([len(x) for x in all_a]), np.array([len(x) for x in all_b])
    a, b = (np.fromiter((i for ids in side for i in ids), np.int64, n.sum()) for side, n in ((all_a, n_a), (all_b, n_b)))
    size_a, size_b = (np.array([len(x) for x in side]) for side in (tokenizers.bytes_a, tokenizers.bytes_b))
    # Texts follow each other, so each ends where tokens of both sides do.
    end_a, end_b = common_ends(np.cumsum(size_a[a]), np.cumsum(size_b[b]))
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[end_a], last_b[end_b] = 1, 1
    # A group's tokens of the first side are written before those of the second.
    before_b = np.append(0, end_b + 1)[np.cumsum(last_a) - last_a]
    before_a = end_a[np.cumsum(last_b) - last_b] + 1
    written = np.empty(len(a) + len(b), object)
    written[np.arange(len(a)) + before_b] = tokenizers.names_a[2 * a + last_a]
    written[np.arange(len(b)) + before_a] = tokenizers.names_b[2 * b + last_b]
    written = written.tolist()
    codes = a[end_a] * len(tokenizers.bytes_b) + b[end_b]
    links = np.searchsorted(end_a, np.append(0, np.cumsum(n_a)))
    tokens = np.append(0, np.cumsum(n_a + n_b))
    rows = []
    for i in range(len(texts)):
        pairs, times = np.unique(codes[links[i]:links[i + 1]], return_counts=True)
        rows.append((n_a[i], n_b[i], links[i + 1] - links[i], b"".join(written[tokens[i]:tokens[i + 1]])[:-1].decode(),
                     pairs.astype("<i8").tobytes(), times.astype("<i4").tobytes()))
    return pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "groups", "pairs", "times"])


@lru_cache(1)
def _tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    return Tokenizers({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}, model)


def _load(ranks: str | None, model: str | None) -> tuple[bytes, bytes]:
    with open(ranks or rank_file(), "rb") as one, open(model or piece_file(), "rb") as other:
        return one.read(), other.read()


def align_tokens(documents: DataFrame, ranks: str | None = None, model: str | None = None, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """For each document (key, n_a, n_b, n_groups, groups, pairs, times).

    ``ranks`` and ``model`` are the files of the byte and the piece vocabulary.
    ``groups`` lists the ids, as in ``a1,a2|b1;a3|b2,b3``. ``pairs`` and
    ``times`` are the pairs of tokens that end together, as packed codes, and
    how often they do. A text that is null or empty, or that a tokenizer would
    change, has no tokens. Each row of the input gives one row; other columns
    are left out.
    """
    files = documents.sparkSession.sparkContext.broadcast(_load(ranks, model))  # the vocabularies, 1.3 MB
    kinds = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups": pa.string(), "pairs": pa.binary(),
             "times": pa.binary()}
    schema = StructType([StructField("key", documents.schema[key].dataType), *[StructField(c, LongType()) for c in (
        "n_a", "n_b", "n_groups")], StructField("groups", StringType()), *[StructField(c, BinaryType()) for c in ("pairs", "times")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*files.value)
        for batch in batches:
            size = np.cumsum(pa.compute.fill_null(pa.compute.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // TEXT, prepend=0, append=-1)).tolist()
            for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if start < end:
                    found = align(tokenizers, batch.column(1).slice(start, end - start).to_pylist())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *[
                        pa.array(found[c], kind) for c, kind in kinds.items()]], schema.names)

    return documents.select(key, text).mapInArrow(run, schema).withColumnRenamed("key", key)


def link_counts(aligned: DataFrame, ranks: str | None = None, model: str | None = None) -> DataFrame:
    """Replace ``pairs`` and ``times`` by what the corpus says about each document's links: (n_links, n_best, count_sum).

    A pair's count is how often its tokens end together in all documents.
    ``n_best`` counts links whose pair is the most frequent of its second
    token, ties included; ``count_sum`` adds up the counts of all links.
    ``aligned`` is read twice, so write it first.
    """
    tokenizers = _tokenizers(*_load(ranks, model))
    possible, size_b = tokenizers.possible_pairs(), len(tokenizers.bytes_b)
    spark = aligned.sparkSession
    codes = spark.sparkContext.broadcast(possible)  # bounded by the vocabularies, whatever the input

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(codes.value), np.int64)
        for batch in batches:
            for pairs, times in zip(batch["pairs"], batch["times"], strict=True):
                counts[np.searchsorted(codes.value, np.frombuffer(pairs, "<i8"))] += np.frombuffer(times, "<i4")
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"pair": held, "n": counts[held]})

    sums = aligned.select("pairs", "times").mapInPandas(add_up, "pair int, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).toPandas()
    counts, most = np.zeros(len(possible), np.int64), np.zeros(size_b, np.int64)
    counts[sums["pair"]] = sums["n"]
    np.maximum.at(most, possible % size_b, counts)
    known = spark.sparkContext.broadcast((counts, counts == most[possible % size_b]))

    def judge(all_pairs: pd.Series, all_times: pd.Series) -> pd.DataFrame:
        rows = []
        for pairs, times in zip(all_pairs, all_times, strict=True):
            place, n = np.searchsorted(codes.value, np.frombuffer(pairs, "<i8")), np.frombuffer(times, "<i4").astype(np.int64)
            rows.append((n.sum(), n[known.value[1][place]].sum(), (n * known.value[0][place]).sum()))
        return pd.DataFrame(rows, columns=["n_links", "n_best", "count_sum"])

    judged = aligned.withColumn("_links", F.pandas_udf(judge, "n_links long, n_best long, count_sum long")("pairs", "times"))
    return judged.select(*[c for c in aligned.columns if c not in ("pairs", "times")], "_links.*")
