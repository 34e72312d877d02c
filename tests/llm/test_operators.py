"""Corpus operators against plain versions, round trips and labelled documents.

All texts are made up for the tests: passwords, keys, card numbers and addresses belong to nobody.
"""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gasworks.llm import (
    bpe, decontamination, html_text, near_copies, passages, pii, quality, queries, secret_scan, shards, token_counts,
)
from gasworks.llm.text import joined_spans, mask_spans

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (5, "é😀 " * 3000), (6, "x" * 50_000)]


def table(spark, rows):
    """Documents with an extra column that shares a name with results."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("mine"))


def mixed(pieces, count, longest=40, seed=1):
    rng = random.Random(seed)
    return [(100 + i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, longest)))) for i in range(count)]


def test_encoding_equals_the_tokenizers_library(spark):
    path = bpe.vocabulary_file()
    library = Tokenizer.from_file(path)
    rows = ODD + mixed(["a", "b", "the", "in", "TH", "é", "ß", "Σ", "<|endoftext|>", "'s", " ", "\n", "7", "½", "</w>",
                        "\x1c", " ", "漢", "é"], 800)
    result = bpe.decode(bpe.encode(table(spark, rows), path), path).collect()
    assert len(result) == len(rows)
    for row in result:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    in_one_pass = bpe.encode_and_decode(table(spark, rows), path).select(result[0].__fields__).collect()
    assert sorted(in_one_pass, key=repr) == sorted(result, key=repr)


def test_workers_keep_no_texts_after_encoding(spark):
    path = bpe.vocabulary_file()
    encode = bpe._udf(spark, path, "encode", "binary", "").func
    with open(path, encoding="utf-8") as file:
        kept = bpe.tokenizer(file.read())
    assert [len(x) for x in encode(iter([pd.Series(["the gas", None])]))] == [2]
    assert not kept.words and kept.words.pack.cache_info().currsize == 0 and kept.model is None


def test_token_counts_equal_the_best_split_of_each_word(spark):
    with open(token_counts.rank_file(), encoding="ascii") as file:
        scores = token_counts.zipf_scores(file.read())

    def pieces(word):
        data, best = b" " + word.encode(), [(0.0, 0)]
        for end in range(1, len(data) + 1):
            best.append(max(((best[start][0] + scores[data[start:end]], start) for start in range(end)
                             if data[start:end] in scores)))
        end, count = len(data), 0
        while end:
            end, count = best[end][1], count + 1
        return count

    rows = ODD[:5] + mixed(["a", "b", "the", "tion", "É", " ", "7", "漢", "ing"], 300)
    for row in token_counts.count_tokens(table(spark, rows), token_counts.rank_file()).collect():
        words = (row["text"] or "").split()
        assert (row["n_words"], row["n_tokens"]) == (len(words), sum(map(pieces, words)))


def spans_of(found, kinds):
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in sorted(
        found, key=lambda x: (x[0], kinds.index(x[1]))))


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_equals_plain_patterns(spark):
    def plain(text):
        digits = lambda x: re.sub("[^0-9]", "", x)
        found = [(m.start(), "email", m.end()) for m in re.finditer(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(x) <= 255 for x in m[0].split("."))]
        found += [(m.start(), "card", m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                  if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
        found += [(m.start(), "phone", m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 10 <= len(digits(m[0])) <= 15]
        return spans_of(found, pii.KINDS)

    rows = ODD + mixed(["1", "22", "255", "7.", "4", "-", " ", "a.b", "@", "c", "+", "x@y.z", "é", "😀", "_", "\n",
                        "4111 1111 1111 1111", "+1 (222) 333-4444"], 1500, 60)
    found = pii.find_personal_data(table(spark, rows)).withColumn("spans", joined_spans(F.filter(
        "personal_data", lambda x: x["kind"] != "iban"))).collect()
    assert [(row["doc_id"], row["spans"]) for row in found] == [(key, plain(text or "")) for key, text in rows]


def test_account_numbers_need_their_checksum_and_context_raises_scores(spark):
    rows = [(1, "iban DE89 3704 0044 0532 0130 00."), (2, "iban DE88 3704 0044 0532 0130 00."), (3, "x +1 222 333 4444"),
            (4, "call +1 222 333 4444")]
    found = {row["doc_id"]: row["personal_data"] for row in pii.find_personal_data(table(spark, rows)).collect()}
    assert [x["kind"] for x in found[1]] == ["iban"] and found[2] == []
    assert found[4][0]["score"] > found[3][0]["score"]


def test_account_numbers_end_where_their_country_says(spark):
    # Example numbers from public descriptions of the format, and one of a made-up country.
    numbers = ("DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO9386011117947",
               "MT84MALT011000012345MTLCAST001S", "FR14 2004 1010 0505 0001 3M02 606")
    cases = [(f"to {number}{more}", [number]) for number in numbers for more in (
        " Please pay", " BIC COBADEFF", " 2024", " A", "", ".")]
    cases += [(" ".join(numbers), list(numbers)), ("to ZZ33 1234 5678 9012 345, please", ["ZZ33 1234 5678 9012 345"]),
              (f"{numbers[0]}0 {numbers[0]}X x{numbers[0]}", [])]
    rows = pii.find_personal_data(table(spark, [(i, text) for i, (text, _) in enumerate(cases)])).collect()
    assert [[r["text"][x["start"]:x["end"]] for x in r["personal_data"] if x["kind"] == "iban"] for r in sorted(
        rows, key=lambda r: r["doc_id"])] == [found for _, found in cases]


def test_secrets_equal_plain_patterns_and_random_runs_are_found(spark):
    def plain(text):
        found = [(m.start(), "assign", m.end()) for m in re.finditer(
            r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
            if len(m[1]) >= 6]
        found += [(m.start(), "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        return spans_of(found, secret_scan.KINDS)

    rows = ODD + mixed(["token", "Password", "api_key", "=", " : ", "'", "AKIA", "ABCDEF0123456789", "deadbeef", "é",
                        "01234567", " ", "z", "\n"], 1500, 30)
    rows.append((9, "key Zx9Q2mLr8TvB4nKc7YpWd3 and 123e4567-e89b-12d3-a456-426614174000 and some-words-with-marks"))
    found = secret_scan.find_secrets(table(spark, rows)).withColumns({
        "known": joined_spans(F.filter("secrets", lambda x: x["kind"].isin("assign", "access", "hex"))),
        "masked": mask_spans(F.col("text"), F.col("secrets"), "[secret]")}).collect()
    assert [(row["doc_id"], row["known"]) for row in found] == [(key, plain(text or "")) for key, text in rows]
    assert found[-1]["masked"].startswith("key [secret] and 123e4567-") and len(found[-1]["secrets"]) == 1


def test_entropy_of_sliding_windows(spark):
    rng = random.Random(3)
    letters = secret_scan.CLASSES["random_text"][0]
    runs = ["".join(rng.choice(letters[:k]) for _ in range(n)) for k in (1, 2, 9, 60) for n in (20, 21, 57)]

    def entropy(part):
        return -sum(n / len(part) * np.log2(n / len(part)) for n in Counter(part).values())

    found = spark.createDataFrame([(x,) for x in runs], "run string").select(
        "run", secret_scan.largest_entropy(F.col("run"), letters).alias("bits")).collect()
    for row in found:
        run = row["run"]
        assert row["bits"] == pytest.approx(max(entropy(run[i:i + 20]) for i in range(len(run) - 19)), abs=1e-9)


def covered(lists, size, times):
    """Which words lie in a window of ``size`` words that occurs over ``times`` times in all lists."""
    windows = Counter(tuple(w[i:i + size]) for w in lists for i in range(len(w) - size + 1))
    for words in lists:
        mask = [False] * len(words)
        for i in range(len(words) - size + 1):
            if windows[tuple(words[i:i + size])] > times:
                mask[i:i + size] = [True] * size
        yield mask


@pytest.mark.parametrize("bucket", [20_000, 5])
def test_shared_passages_equal_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(passages, "BUCKET", bucket)
    rng = random.Random(2)
    common = [f"w{rng.randint(0, 30)}" for _ in range(200)]
    rows = list(ODD[:6])
    for i in range(150):
        at = rng.randint(0, 150)
        rows.append((100 + i, " ".join([f"u{i}"] * rng.randint(0, 40) + common[at:at + rng.randint(0, 90)])))
    found = passages.remove_repeated(table(spark, rows)).collect()
    lists = [passages.WORD.findall(text or "") for _, text in rows]
    expected = [(key, len(words), sum(mask), " ".join(w for w, m in zip(words, mask) if not m))
                for (key, _), words, mask in zip(rows, lists, covered(lists, 35, 1))]
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in found) == sorted(expected)


def test_windows_are_compared_by_digests_of_one_size():
    text = ("long" * 500 + "  er\u00a0words \t").encode() * 6
    one, two = passages.window_digests(text, np.array([0, 4]), np.array([3, 1]), 4)
    assert len(one) == 3 * passages.DIGEST and two == one[:passages.DIGEST] != one[passages.DIGEST:2 * passages.DIGEST]


def test_repeated_words_equal_brute_force():
    rng = random.Random(4)
    for size in (0, 3, 5, 6, 40, 400):
        words = [rng.choice("abc") for _ in range(size)]
        assert quality.repeated_words(words) == sum(next(covered([words], 5, 1)))


def test_quality_agrees_with_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").withColumnRenamed("quality", "label")
    judged = queries.quality_verdicts(spark, sf001).join(labels, "doc_id").filter("not base_failed")
    right = judged.agg(F.avg((F.col("kept") == (F.col("label") == 1)).cast("double"))).first()[0]
    assert right > 0.95
    odd = quality.judge(table(spark, ODD)).collect()
    assert len(odd) == len(ODD) and not any(row["kept"] for row in odd if row["doc_id"] < 5)


def near(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_near_copies_form_groups(spark):
    rng = random.Random(6)
    bases = [[f"{i}w{rng.randrange(500)}" for _ in range(200)] for i in range(20)]
    rows = ODD + [(1000 + 100 * i + j, near(rng, base, j % 3)) for i, base in enumerate(bases) for j in range(12)]
    found = [(r["doc_id"], r["group"]) for r in near_copies.group_near_copies(table(spark, rows)).collect()]
    assert len(found) == len(rows)
    assert {(key, group) for key, group in found if key >= 1000} == {
        (key, key // 100 * 100) for key, _ in rows if key >= 1000}
    assert all(key == group or {key, group} <= {1, 2} for key, group in found if key < 1000)


def test_stages_keep_documents_with_missing_and_shared_ids(spark, tmp_path):
    rng = random.Random(11)
    a, b, c, d, e = (" ".join(f"{name}{rng.randrange(500)}" for _ in range(100)) for name in "abcde")
    docs = table(spark, [(None, a), (None, b), (5, c), (5, d), (7, c), (None, d), (3, e), (3, e), (9, f"{e} more")])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr) == sorted(
        [(None, a), (None, b), (5, c), (5, d), (3, e)], key=repr)
    spark.createDataFrame([(1, a), (2, d)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs.limit(4), str(tmp_path))
    assert {(r["doc_id"], r["text"]) for r in clean.collect()} == {(None, b), (5, c)}


def test_empty_tables_go_through_every_stage(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert quality.judge(docs).count() == 0
    spark.createDataFrame([(1, "some words of an item")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_long_random_strings_are_scanned_in_time(spark):
    rng = random.Random(11)
    text = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/") for _ in range(1_000_000))
    start = time.monotonic()
    found = secret_scan.find_secrets(table(spark, [(1, text)])).first()["secrets"]
    assert found and time.monotonic() - start < 60


def test_components_follow_long_chains(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 50), (100, 60)]
    found = near_copies.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["a"], r["b"]) for r in found} == {(i, 0) for i in range(1, 41)} | {(100, 50), (60, 50)}


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(7)
    items = [(i, " ".join(f"b{rng.randrange(300)}" for _ in range(40))) for i in range(10)] + [(90, None), (91, "a")]
    rows = list(ODD)
    for i in range(10):
        filler = " ".join(f"f{rng.randrange(300)}" for _ in range(100))
        rows += [(100 + i, f"{filler} {near(rng, items[i][1].split(), 5).upper()}. {filler}"), (200 + i, filler)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(table(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100 + i, i) for i in range(10)}
    assert decontamination.find_leaks(table(spark, rows), benchmark.limit(0)).count() == 0


def test_copies_with_evenly_spread_edits_are_found(spark):
    rng = random.Random(9)
    items = [(i, " ".join(f"i{i}w{j}" for j in range(size))) for i, size in enumerate((12, 12, 70, 70, 70, 6))]
    edits = {0: {5}, 1: set(), 2: set(range(3, 70, 7)), 3: set(range(2, 70, 3)), 4: {30}, 5: {3}}
    filler = " ".join(f"f{rng.randrange(300)}" for _ in range(3000))
    rows = [(i, " ".join([filler, *("new" if j in edits[i] else word for j, word in enumerate(text.split())), filler]))
            for i, text in items]
    rows += [(10 + i, text) for i, text in items]  # unchanged copies don't hide the edited ones
    rows += [(20, items[4][1].replace(" ", " and ")), (21, "i5w0 i5w1 other words")]
    found = decontamination.find_leaks(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    scores = {(r["doc_id"], r["item_id"]): r["score"] for r in found.collect()}
    assert set(scores) == {(i + more, i) for i in range(6) for more in (0, 10)} | {(20, 4)}
    assert scores[0, 0] == pytest.approx(21 / 24) and scores[10, 0] == 1


def test_no_match_is_missed_for_its_bound():
    rng = random.Random(10)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 12))) for _ in range(60)]
    items = decontamination.Items(list(enumerate(texts)), 0.5)
    for size in (0, 1, 2, 5, 20, 60) * 5:
        words = items.read(" ".join(rng.choice("abcdefghxyz") for _ in range(size)))
        scores = [decontamination.align(own, words)[0] for _, own in items.words]
        assert {i: share for i, share, _ in items.matches(words, 0.5)} == {
            i: score / 2 / len(own) for (i, own), score in zip(items.words, scores)
            if score >= 6 and score >= len(own)}


def test_search_time_hardly_grows_with_the_benchmark():
    rng = random.Random(12)
    words = [f"w{i}" for i in range(5000)]

    def searched(count):
        items = decontamination.Items([(i, " ".join(rng.choices(words, k=30))) for i in range(count)], 0.5)
        passages = [items.read(" ".join(rng.choices(words, k=1000))) for _ in range(100)]
        start = time.perf_counter()
        candidates = sum(len(items.seeded(passage)) for passage in passages)
        return candidates, time.perf_counter() - start

    candidates, seconds = searched(20_000)
    assert candidates < 100 * 20_000 / 100 and seconds < 5


def test_seeds_reach_every_match_of_long_items():
    rng = random.Random(13)
    for least in (0.5, 0.55, 0.8):
        items = decontamination.Items([(i, " ".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(3, 40))))
                                       for i in range(30)], least)
        for _, own in items.words * 10:
            edited = [x for word in own.tolist() for x in rng.choices(
                ([word], [0], [], [word, 0], [word, 0, 0]), (6, 1, 1, 1, 1))[0]]
            passage = np.array(edited, np.int64)
            scores = [decontamination.align(other, passage)[0] for _, other in items.words]
            expected = np.flatnonzero(items.enough(np.array(scores), slice(None), least))
            assert set(expected) <= set(items.seeded(passage)) and set(expected) <= set(items.candidates(passage, least))


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rng = random.Random(8)
    rows = ODD + [(100 + i, "same text " * 5 if i % 3 == 0 else "x" * rng.randrange(200)) for i in range(6000)]
    found = shards.assign_shards(table(spark, rows), 8).toPandas()
    assert sorted(found["doc_id"]) == sorted(key for key, _ in rows)
    small = found[found["size"] < 1000]
    held = found.groupby("shard")["size"].sum()
    assert len(small) and held.max() - held.min() < found["size"].max() + 0.05 * held.mean()
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert shards.assign_shards(table(spark, rows).limit(0)).count() == 0


def test_pages_are_laid_out(spark):
    html = ("<title>no</title><p>One<p>two <b>b</b>old<ul><li>a<li>b<ol><li>x<li>y</ol></ul><table><tr><th>Name<th>N"
            "<tr><td>alpha<td>1</table>after<div style='display: none'>no</div><pre> a\n  b</pre>&amp; end<br>x")
    expected = "One\n\ntwo bold\n\n- a\n- b\n\n  1. x\n  2. y\n\nName   N\nalpha  1\n\nafter\n\n a\n  b\n\n& end\nx"
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<div>" * 20_000 + "deep"), (5, "</p></td><li>x")],
                                  "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found == {1: expected, 2: "", 3: "", 4: "deep", 5: "- x"}


@pytest.mark.parametrize("html", [
    "<html><head><title>T</title><body><p>Hello</body></html>", "<head><title>T</title><meta charset=utf-8><p>Hello",
    "<head><style>p {}</style>\n<script>no()</script>\nHello", "<head><link rel=icon><img src=x>Hello",
    "<head><title>T</title></head><body>Hello", "<head><head><title>T</title><div>Hello</div></head>"])
def test_heads_end_where_the_page_starts(html):
    assert html_text.visible_text(html) == "Hello"


@pytest.mark.parametrize(("html", "text"), [
    ("<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>.",
     "So x=2."),
    ("<math><mfrac><mn>1</mn><mn>2</mn></mfrac></math>", "1 2"),
    ("<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><path d='M0'/><text>Gas</text><text>Oil</text></svg>"
     "<desc>yes</desc>", "Gas Oil yes"),
    ("Note<textarea rows=2>one <b>\ntwo</b> &amp; <br/></textarea>end", "Note\none <b>\ntwo</b> & <br/>\nend"),
    ("Unit <select><option>MWh<option selected>GWh<option>TWh</select> a day", "Unit GWh a day"),
    ("<select><option disabled>no</option><optgroup label=x><option>first</option><option>no</option></select>", "first"),
    ("<select><option selected disabled hidden>Choose</option><option>no</option></select>", "Choose"),
    ("<select multiple><option>a<option hidden>no<option label=b>no</select>c", "a\nb\nc"),
    ("<div hidden><svg><text>no</text></svg><select><option>no</select><textarea>no</textarea></div>yes", "yes"),
    ("<select><option>a<input>b", "a b")])
def test_formulas_drawings_and_fields_are_shown(html, text):
    assert html_text.visible_text(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("<pre>x = <b>1</b>;\n  <i>y</i>  = <b>2</b>\n\nz</pre>end", "x = 1;\n  y  = 2\n\nz\n\nend"),
    ("a<br><br>b<br>c<br/> <br/>d", "a\n\nb\nc\n\nd"),
    ("<form>Name <input value=Ann><input type=hidden value=no><input type=submit value=Send></form>", "Name Ann Send")])
def test_inline_tags_breaks_and_buttons(html, text):
    assert html_text.visible_text(html) == text


def test_wide_cells_are_wrapped_and_whole():
    words = [f"word{i}" for i in range(8000)]
    rows = "".join(f"<tr><td>{i}<td>b<td>c" for i in range(300))
    text = html_text.visible_text(f"<table><tr><td>{' '.join(words)}<td>{'x' * 5000}<td>{' '.join(words)}{rows}</table>")
    assert sorted(text.split()) == sorted([*words, *words, "x" * 5000, *map(str, range(300)), *["b", "c"] * 300])
    assert len(text) < 400_000 and " ".join(words) in text


def test_cells_outside_tables_are_kept():
    assert html_text.visible_text("<ul><li><td>text</td></li><li>a<tr><td>b<td>c</ul>") == "- text\n- a\n  b  c"


def test_queries_run_on_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    rows = spark.read.parquet(f"{folder}/documents.parquet").count()
    for query in (queries.secret_spans, queries.personal_data_spans, queries.unigram_token_counts, queries.even_shards,
                  queries.byte_pair_round_trip, queries.quality_verdicts, queries.without_shared_passages,
                  queries.near_copy_groups):
        assert query(spark, folder).count() == rows
