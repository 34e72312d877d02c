"""Byte-pair encoding of whole texts with a public vocabulary, and decoding.

The encoder backtracks over token matches instead of merging pairs step by
step. An Aho-Corasick automaton gives the longest token at a position of a
word. It is kept if it is compatible with the token before it, that is, if
merging both texts from scratch would leave exactly these two tokens; else the
next shorter token is tried, and if none is left, the token before is
shortened. A sequence whose neighbours are all compatible is the one that
merging gives, so no token is tried twice at a position and the work is linear
in the word's length.

Decoding copies each token's text from one byte string by a table of offsets.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_END = "</w>"
# Words, digits and runs of other marks, as the vocabulary's own splitter cuts them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
CACHED_WORDS, CACHED_LENGTH = 100_000, 100  # what a worker remembers: texts, and their length
DECODED_AT_ONCE = 100_000  # ids
ROWS_AT_ONCE = 500  # rows whose results a worker holds before it hands them on


def vocabulary_file(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder(dict):
    """Packed ids (unsigned 32-bit little-endian) of texts without blanks, encoded when first asked for."""

    def __init__(self, merges: list[tuple[str, str]], ids: dict[str, int]):
        self.parts, self.rank, self.merged = {}, {}, {}
        for rank, (left, right) in enumerate(merges):
            a, b, whole = ids[left], ids[right], ids[left + right]
            self.parts[whole], self.rank[whole], self.merged[a, b] = (a, b), rank, whole
        self.edge = lru_cache(1 << 13)(self._edge)
        self.pack = lru_cache(CACHED_WORDS)(lambda word: np.array(self.encode(word), "<u4").tobytes())
        self.compatible = lru_cache(1 << 17)(lambda left, right: self._first_merge_across(left, right) == inf)
        letters, tokens = _byte_letters(), {}
        for token, number in ids.items():
            if number not in self.parts or self._first_merge_across(*self.parts[number]) == self.rank[number]:
                ended = token.endswith(WORD_END) and token != WORD_END
                data = [letters[c] for c in (token.removesuffix(WORD_END) if ended else token)]
                tokens[self._symbols(data, ended)] = number
        self.size = {number: len(symbols) for symbols, number in tokens.items()}
        self.shorter = {number: next((tokens[symbols[:i]] for i in range(len(symbols) - 1, 0, -1)
                                      if symbols[:i] in tokens), None) for symbols, number in tokens.items()}
        self.matches = ahocorasick.Automaton()
        for symbols, number in tokens.items():
            self.matches.add_word(symbols, number)
        self.matches.make_automaton()

    @staticmethod
    def _symbols(data: bytes | list[int], ended: bool = True) -> str:
        """One character a byte; a word's last byte has characters of its own."""
        return "".join(map(chr, data[:-1])) + chr(data[-1] + 256 * ended)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge while ``token`` is built, each with the rank that ends it."""
        found, until = [], inf
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            token, until = self.parts[token][side], self.rank[token]

    def _first_merge_across(self, left: int, right: int) -> float:
        """Rank of the first merge across the border of two tokens built side by side."""
        first = inf
        for a, a_until in self.edge(left, 1):
            for b, b_until in self.edge(right, 0):
                if (whole := self.merged.get((a, b))) is not None:
                    rank = self.rank[whole]
                    if rank < a_until and rank <= b_until:  # of equal pairs the leftmost merges first
                        first = min(first, rank)
        return first

    def encode(self, word: str) -> list[int]:
        symbols = self._symbols(word.encode())
        path, at, token = [], 0, next(self.matches.iter_long(symbols))[1]
        while True:
            if token is None:  # nothing fits here, so the token before must be shorter
                last = path.pop()
                at, token = at - self.size[last], self.shorter[last]
            elif path and not self.compatible(path[-1], token):
                token = self.shorter[token]
            else:
                path.append(token)
                at += self.size[token]
                if at == len(symbols):
                    return path
                token = next(self.matches.iter_long(symbols, at))[1]

    def forget(self) -> None:
        """Let go of all texts encoded so far, which take more memory than the vocabulary."""
        self.clear()
        self.pack.cache_clear()
        self.compatible.cache_clear()
        self.edge.cache_clear()

    def __missing__(self, text: str) -> bytes:
        packed = b"".join(map(self.pack, WORDS.findall(text)))
        if len(text) <= CACHED_LENGTH:
            self[text] = packed
        return packed


class Tokenizer:
    """Encodes and decodes texts by a vocabulary file's content."""

    def __init__(self, spec: str):
        content = json.loads(spec)
        model, added = content["model"], {t["content"]: t["id"] for t in content["added_tokens"]}
        self.model: dict | None = model
        self.added = {text: np.array([number], "<u4").tobytes() for text, number in added.items()}
        self.border = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
        texts = {number: text for text, number in (model["vocab"] | added).items()}
        pieces = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.letters = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.cumsum([0, *map(len, pieces)])

    @cached_property
    def words(self) -> WordEncoder:
        """Built when the first text is encoded; decoding needs the table of offsets only."""
        model, self.model = self.model, None
        return WordEncoder([tuple(m) for m in model["merges"]], model["vocab"])

    def forget(self) -> None:
        """Keep the vocabulary only."""
        if self.model is None:
            self.words.forget()

    def encode(self, text: str) -> bytes:
        packed = []
        for part in self.border.split(text):
            if part in self.added:
                packed.append(self.added[part])
            else:
                # lower() alone would give a sigma at the end of a word its final form.
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                packed.extend(map(self.words.__getitem__, plain.lower().replace("\n", " ").split(" ")))
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        ids, parts = np.frombuffer(packed, "<u4"), []
        for i in range(0, len(ids), DECODED_AT_ONCE):
            some = ids[i:i + DECODED_AT_ONCE]
            starts, sizes = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            ends = np.cumsum(sizes)
            parts.append(self.letters[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(parts)[:-1].decode()

    def round_trip(self, text: str) -> tuple[bytes, str]:
        packed = self.encode(text)
        return packed, self.decode(packed)


@lru_cache(1)
def tokenizer(spec: str) -> Tokenizer:
    """The tokenizer of a vocabulary file's content, built once in each process."""
    return Tokenizer(spec)


def _udf(spark: SparkSession, path: str, method: str, returns: str, empty: str | bytes):
    with open(path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())  # as large as the vocabulary, whatever the input

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        owner = tokenizer(spec.value)
        apply = getattr(owner, method)
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                found = [apply(empty if x is None else x) for x in batch.iloc[i:i + ROWS_AT_ONCE]]
                yield pd.DataFrame(found, columns=["ids", "text"]) if method == "round_trip" else pd.Series(
                    found, dtype=object)
        owner.forget()  # the worker may go on to other work, which needs the memory

    return F.pandas_udf(run, returns)


def encode(documents: DataFrame, path: str, text: str | Column = "text", ids: str = "token_ids") -> DataFrame:
    """Add the ids of each whole text, packed as unsigned 32-bit little-endian numbers.

    A null or empty text has no ids. Special tokens written out in a text
    become their own ids. An input column called as ``ids`` is replaced.
    """
    return documents.withColumn(ids, _udf(documents.sparkSession, path, "encode", "binary", "")(text))


def decode(encoded: DataFrame, path: str, ids: str | Column = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of packed ids: the vocabulary's own token texts, joined by one space.

    Null or no ids give an empty text. An input column called as ``text`` is replaced.
    """
    return encoded.withColumn(text, _udf(encoded.sparkSession, path, "decode", "string", b"")(ids))


def encode_and_decode(documents: DataFrame, path: str, text: str | Column = "text", ids: str = "token_ids",
                      decoded: str = "decoded") -> DataFrame:
    """Add what ``encode`` and ``decode`` would, in one pass over the texts."""
    both = _udf(documents.sparkSession, path, "round_trip", "ids binary, text string", "")(text)
    return documents.withColumn("_both", both).withColumns(
        {ids: F.col("_both")["ids"], decoded: F.col("_both")["text"]}).drop("_both")
