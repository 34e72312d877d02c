"""From raw documents to a tokenised training corpus.

Every stage takes the documents that the one before has kept and returns
documents with the same columns, the last one with their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasworks.llm import bpe, decontamination, near_copies, quality, secret_scan
from gasworks.llm.text import mask_spans
from gasworks.session import new_output_dir
from gasworks.tables import read_table


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, which tells documents apart whose doc_id is missing or shared by different texts."""
    return docs.withColumn("row_key", F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), F.coalesce(
        F.md5(F.col("text").cast("binary")), F.lit("none"))).cast("binary")))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules judge to be worth keeping."""
    return quality.judge(docs).filter("kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least doc_id of each group of near-copies; one without a doc_id if none has any."""
    return near_copies.keep_one(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    keyed = with_row_key(docs)
    leaks = decontamination.find_leaks(keyed, read_table(spark, folder, "benchmark"), key="row_key")
    return keyed.join(leaks.select("row_key").distinct(), "row_key", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    found = secret_scan.find_secrets(docs, secrets="_secrets")
    masked = mask_spans(F.col("text"), F.col("_secrets"), "[secret]")
    return found.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's tokens, and the text that they decode to."""
    return bpe.encode_and_decode(docs, bpe.vocabulary_file()).select(
        "doc_id", "lang", "source", "token_ids", "decoded")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("byte-pair encoding", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is written before the next reads it."""
    docs, out = read_table(spark, folder, "documents"), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
