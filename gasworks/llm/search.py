"""Ranked lexical search: the best documents for each of many queries, exactly.

Documents are indexed in shards, each built and searched by one task. A list of
postings is cut into compressed blocks; each block states its highest term
count and its shortest document, which bound what it can add to a score.

A shard is searched by Block-Max MaxScore. Terms are ordered by the most they
can add. Those at the low end that can't reach the k-th best score together
aren't essential: only documents of the other lists are candidates. A candidate
is looked up in the lists that aren't essential as long as the bounds of its
blocks leave it a chance, and only such blocks are decompressed. The shards'
best documents are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from gasworks.llm.regions import written

SHARD, POSTINGS = 65_536, 8_000_000  # documents and postings of a shard, at most about
BLOCK = 128  # postings that are compressed together
SPAN = 8192  # documents that are scored at once
QUERIES = 4_000_000  # characters of queries that are answered in one pass
# Letters, digits and everything beyond ASCII are parts of terms; A to Z count as a to z.
CHARACTERS = bytes(i if i > 127 else ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text, in order."""
    return (text or "").encode().translate(CHARACTERS).split()


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs, after a byte that says how many."""
    width = next(w for w in (1, 2, 4, 8) if w == 8 or numbers.max() < 1 << 8 * w)
    return bytes([width]) + numbers.astype(f"<u{width}").tobytes()


def _unpacked(packed: bytes, count: int) -> tuple[np.ndarray, bytes]:
    end = 1 + packed[0] * count
    return np.frombuffer(packed[1:end], f"<u{packed[0]}").astype(np.int64), packed[end:]


def _shard(keys: pa.Array, lengths: np.ndarray, document: np.ndarray, term: np.ndarray) -> dict[str, object]:
    """One shard's index; ``document`` and ``term`` have an entry for each occurrence of a query's term."""
    order = pc.sort_indices(keys).to_numpy()  # equal scores are ranked by key
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    lengths = lengths[order]
    postings, times = np.unique(term * len(keys) + place[document], return_counts=True)
    term, document = postings // max(len(keys), 1), postings % max(len(keys), 1)
    held, first, count = np.unique(term, return_index=True, return_counts=True)
    blocks, last, most, shortest = [], [], [], []
    for start, end in zip(first.tolist(), (first + count).tolist(), strict=True):
        for at in range(start, end, BLOCK):
            own, n = document[at:min(at + BLOCK, end)], times[at:min(at + BLOCK, end)]
            blocks.append(_packed(np.diff(own, prepend=own[0])) + _packed(n))
            last.append(int(own[-1]))
            most.append(int(n.max()))
            shortest.append(int(lengths[own].min()))
    return {"keys": keys.take(pa.array(order)), "lengths": lengths, "terms": held, "holding": count, "blocks": blocks,
            "last": last, "most": most, "shortest": shortest}


def build_index(documents: DataFrame, vocabulary: list[bytes], key: str, text: str) -> DataFrame:
    """An index of all documents for the given terms: a row for each shard."""
    places = documents.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})
    kind = documents.schema[key].dataType
    fields = {"keys": kind, "lengths": LongType(), "terms": IntegerType(), "holding": LongType(), "blocks": BinaryType(),
              "last": IntegerType(), "most": LongType(), "shortest": LongType()}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, keys, lengths, document, term = places.value, [], [], [], []

        def shard() -> pa.RecordBatch:
            own = _shard(pa.concat_arrays(keys), np.array(lengths, np.int64),
                         np.repeat(np.arange(len(term)), [len(x) for x in term]), np.concatenate(term))
            types = {"terms": pa.int32(), "last": pa.int32(), "blocks": pa.binary()}
            arrays = {c: x if c == "keys" else pa.array(x, types.get(c, pa.int64())) for c, x in own.items()}
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], x) for x in arrays.values()], list(arrays))

        held = 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                keys.append(part.column(0))
                for value in part.column(1).to_pylist():
                    words = terms(value)
                    lengths.append(len(words))
                    term.append(np.array([of[word] for word in words if word in of], np.int64))
                    held += len(term[-1])
                if len(lengths) >= SHARD or held >= POSTINGS:
                    yield shard()
                    keys, lengths, term, held = [], [], [], 0
        if lengths:
            yield shard()

    return documents.select(key, text).mapInArrow(build, StructType([
        StructField(name, ArrayType(field)) for name, field in fields.items()]))


class Shard:
    """A shard that answers queries; ``weights`` has each term's weight, ``scale`` how much a document's length counts."""

    def __init__(self, row: dict[str, np.ndarray], weights: np.ndarray, documents: int, length: int):
        self.documents, self.length = documents, length
        self.discount = self._discount(row["lengths"])
        self.last, self.blocks, self.weights = row["last"], row["blocks"], weights
        self.holding = dict(zip(row["terms"].tolist(), row["holding"].tolist(), strict=True))
        ends = np.cumsum(-(-row["holding"] // BLOCK)).tolist()
        self.where = dict(zip(row["terms"].tolist(), zip([0, *ends], ends), strict=False))
        self.bounds = self._share(row["most"], self._discount(row["shortest"]))
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _discount(self, lengths: np.ndarray) -> np.ndarray:
        return 50 + 50 * lengths * self.documents // self.length

    @staticmethod
    def _share(times: np.ndarray, discount: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times // (1000 * times + 20 * discount)

    def block(self, term: int, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what the term adds to their scores."""
        if number not in self.read:
            start, end = self.where[term]
            count = BLOCK if number < end - 1 else self.holding[term] - BLOCK * (end - 1 - start)
            steps, rest = _unpacked(self.blocks[number].as_py(), count)
            document = int(self.last[number]) - int(steps.sum()) + np.cumsum(steps)
            self.read[number] = document, int(self.weights[term]) * self._share(_unpacked(rest, count)[0], self.discount[document])
        return self.read[number]

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the k best documents above 0, highest first, equal ones in order."""
        lists = [t for t in query.tolist() if t in self.where and self.weights[t] > 0]
        most = {t: int(self.weights[t] * self.bounds[slice(*self.where[t])].max()) for t in lists}
        lists.sort(key=most.__getitem__)
        reach = np.cumsum([most[t] for t in lists])  # of a term and all that can add less
        found, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for start in range(0, len(self.discount) if lists else 0, SPAN):
            essential = int(np.searchsorted(reach, least))
            total = np.zeros(SPAN, np.int64)
            for term in lists[essential:]:
                first, end = self.where[term]
                low, high = first + np.searchsorted(self.last[first:end], [start, start + SPAN])
                for number in range(low, min(high + 1, end)):
                    document, added = self.block(term, number)
                    inside = (document >= start) & (document < start + SPAN)
                    total[document[inside] - start] += added[inside]
            some = np.flatnonzero(total)
            for i in range(essential - 1, -1, -1):
                some = some[total[some] + reach[i] >= least]
                first, end = self.where[lists[i]]
                number = first + np.searchsorted(self.last[first:end], some + start)
                bound = np.where(number < end, self.weights[lists[i]] * self.bounds[np.minimum(number, end - 1)], 0)
                chance = total[some] + bound + (reach[i - 1] if i else 0) >= least
                some, number = some[chance], number[chance]
                for one in np.unique(number[number < end]).tolist():
                    document, added = self.block(lists[i], one)
                    wanted = some[number == one] + start
                    at = np.minimum(np.searchsorted(document, wanted), len(document) - 1)
                    same = document[at] == wanted
                    total[wanted[same] - start] += added[at[same]]
            found, scores = np.append(found, some + start), np.append(scores, total[some])
            order = np.lexsort((found, -scores))[:k]
            found, scores = found[order], scores[order]
            if len(found) == k:
                least = max(int(scores[-1]), 1)
        return found[scores > 0], scores[scores > 0]


def _answer(documents: DataFrame, queries: list[tuple[object, str]], kind, k: int, key: str, text: str) -> DataFrame:
    """(query, item, key, score) of each shard's best documents for one block of queries."""
    spark = documents.sparkSession
    schema = StructType([StructField("query", IntegerType()), StructField("item", kind),
                         StructField("key", documents.schema[key].dataType), StructField("score", LongType())])
    asked = [sorted(set(terms(text))) for _, text in queries]
    vocabulary = sorted(set().union(*asked))
    index = written(build_index(documents, vocabulary, key, text), "index")
    size = index.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not vocabulary or not size[1]:
        return spark.createDataFrame([], schema)
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select(F.explode(F.arrays_zip("terms", "holding")).alias("x")).groupBy("x.terms").agg(
            F.sum("x.holding")).collect():  # one row for each of the queries' terms
        weights[term] = math.floor(1000 * math.log((2 * size[0] + 2) / (2 * n + 1)))
    places = {term: i for i, term in enumerate(vocabulary)}
    shared = spark.sparkContext.broadcast((
        weights, [np.array([places[t] for t in own], np.int64) for own in asked],
        pa.array([item for item, _ in queries], documents.sparkSession.createDataFrame(
            [], StructType([StructField("item", kind)])).toArrow().schema.field(0).type)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked, items = shared.value
        for batch in batches:
            for row in range(len(batch)):
                values = {c: batch.column(c)[row].values for c in batch.schema.names}
                shard = Shard({c: x if c == "blocks" else x.to_numpy() for c, x in values.items() if c != "keys"},
                              weights, *size)
                best = [shard.best(query, k) for query in asked]
                query = np.repeat(np.arange(len(best)), [len(found) for found, _ in best])
                yield pa.RecordBatch.from_arrays([
                    pa.array(query, pa.int32()), items.take(pa.array(query)),
                    values["keys"].take(pa.array(np.concatenate([found for found, _ in best]))),
                    pa.array(np.concatenate([scores for _, scores in best]), pa.int64())], schema.names)

    return index.mapInArrow(search, schema)


def search(documents: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
           item: str = "item_id") -> DataFrame:
    """The ``k`` best documents for each query: (item, rank, key, score), the highest score first, then by key.

    Terms are runs of letters, digits and characters beyond ASCII. A rare term
    counts more, and more often in a short document. Only scores above 0 are
    returned. Null texts have no terms, as documents and as queries. Each
    repeated row of documents has a rank of its own; repeated queries are
    answered once, and different texts under one item each have their own ranks.
    """
    asked = queries.select(F.col(item).alias("item"), F.col(text).alias("text")).filter("text is not null").distinct()
    passes = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERIES + 1
    found = [_answer(documents, [tuple(row) for row in asked.filter(
        F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()], asked.schema["item"].dataType, k, key, text).withColumn(
        "pass", F.lit(i)) for i in range(passes)]
    rank = F.row_number().over(Window.partitionBy("pass", "query").orderBy(F.desc("score"), F.asc_nulls_last("key")))
    return reduce(DataFrame.union, found).withColumn("rank", rank).filter(F.col("rank") <= k).select(
        F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
