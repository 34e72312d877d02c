"""Token alignment against the libraries' tokens and a plain walk over byte offsets."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gasworks.llm import alignment, queries


def plain(rows):
    """(key, n_a, n_b, groups, links) of each text; links are pairs of ids."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = ByteLevel(add_prefix_space=False, use_regex=False)
    char = {visible.pre_tokenize_str(chr(i))[0][0]: i for i in range(128)}  # ASCII only; others by length
    for key, text in rows:
        whole = f" {text}".encode() if text else b""
        a = first.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        size_a = [len(first.id_to_token(i)) for i in a]  # one visible character for each byte
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(second.id_to_piece, b))]
        assert sum(size_a) == len(whole) and len(char) == 128
        if b"".join(bytes_b) != whole:
            a, b, size_a, bytes_b = [], [], [], []
        ends_a, ends_b = np.cumsum(size_a).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_i, to_j = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            links.append((a[to_i - 1], b[to_j - 1]))
            i, j = to_i, to_j
        yield key, len(a), len(b), ";".join(groups), links


def test_groups_and_counts_equal_a_plain_walk(spark, tmp_path):
    rng = random.Random(8)
    pieces = ["the", " market", " Gas", "é", "漢字", "\n", "  ", "▁", "<|endoftext|>", "<s>", "'s", "1234", "\x00", "x" * 40, "😀"]
    rows = [(1, None), (2, ""), (3, " "), (4, "a ▁b"), (5, "same text here"), (5, "same text here"), (None, "the"), (6, "ab " * 20_000)]
    rows += [(10 + i, "".join(rng.choice(pieces) for _ in range(rng.randrange(30)))) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_a", F.lit("mine")).write.parquet(f"{tmp_path}/documents.parquet")
    expected = list(plain(rows))
    counts = Counter(link for *_, links in expected for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    wanted = [(key, n_a, n_b, len(links), hashlib.sha256(groups.encode()).hexdigest() if groups else "", len(links),
               sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
              for key, n_a, n_b, groups, links in expected]
    found = queries.aligned_tokens(spark, str(tmp_path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_pieces_of_the_merge_find_all_common_ends(work):
    rng = np.random.default_rng(9)
    for size in (0, 1, 5, 300):
        a, b = (np.unique(rng.integers(0, 2 * size + 1, size)) for _ in range(2))
        in_a, in_b = alignment.common_ends(a, b, work)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()
        cuts = alignment.diagonals(a, b, work)
        assert (np.diff(cuts) <= work).all() and cuts[-1] == len(a)
