"""Jobs over whole tables of a corpus: each applies one operator and returns its findings by document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasworks.llm import (
    alignment, bpe, decontamination, html_text, jaccard_join, near_copies, passages, pii, quality, search, secret_scan,
    shards, token_counts,
)
from gasworks.llm.regions import written
from gasworks.llm.text import joined_spans
from gasworks.tables import read_table


def _digest_of(spans: Column, kinds: tuple[str, ...]) -> Column:
    """SHA-256 of the spans of some kinds, written as text."""
    return F.sha2(joined_spans(F.filter(spans, lambda x: x["kind"].isin(*kinds))).cast("binary"), 256)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and random-looking strings."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    known = ("assign", "access", "hex")
    return found.select("doc_id", *[_count(F.col("secrets"), kind).alias(f"n_{kind}") for kind in known],
                        _digest_of(F.col("secrets"), known).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail addresses, network addresses, card, phone and account numbers."""
    found = pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    known, spans = ("email", "ip", "card", "phone"), F.col("personal_data")
    return found.select("doc_id", *[_count(spans, kind).alias(f"n_{kind}") for kind in known],
                        _digest_of(spans, known).alias("base_sha256"), joined_spans(spans).alias("spans"),
                        F.array_max(F.transform(spans, lambda x: x["score"])).alias("top_score"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words and tokens each document has."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, token_counts.rank_file()).drop("text")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, and the text that they decode to, as digests."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(documents, bpe.vocabulary_file()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is worth keeping."""
    judged = quality.judge(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 40 shards of nearly equal bytes, equal texts side by side."""
    dealt = shards.assign_shards(read_table(spark, folder, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 35 words or more that occur elsewhere are gone."""
    kept = passages.remove_repeated(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that each document belongs to, named by its least doc_id."""
    return near_copies.group_near_copies(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, word for word or edited."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each web page."""
    return html_text.extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "text")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by nine tenths of their word triples, with the component that links lead through."""
    return jaccard_join.link_similar(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how usual its matches are in the corpus."""
    aligned = alignment.align_tokens(read_table(spark, folder, "documents")).withColumn("groups_sha256", F.when(
        F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")).drop("groups")
    return alignment.link_counts(written(aligned, "aligned"))
