"""Versioned JSON bundle of every curated dataset and current health."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasworks.operators.health import current_status
from gasworks.session import new_output_dir
from gasworks.tables import gas_series, read_table

HASH_MODULUS = 1 << 32


def row_hash(columns: list[str]) -> F.Column:
    """A row's 32-bit hash as a decimal, ready to be summed exactly."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(HASH_MODULUS)).cast("decimal(38,0)")


def hash_text(total) -> F.Column:
    """Sum of row hashes reduced modulo 2^32, as 8 lower-case hex digits."""
    reduced = F.pmod(F.coalesce(total, F.lit(0).cast("decimal(38,0)")), F.lit(HASH_MODULUS)).cast("bigint")
    return F.lower(F.lpad(F.hex(reduced), 8, "0"))


def content_hash(df: DataFrame) -> DataFrame:
    """An 8-hex-digit hash of all rows that ignores their order.

    Each row hashes to 32 bits; the hashes are summed exactly as decimals
    (repeated rows count each time) and reduced modulo 2^32. The sum is a
    plain aggregate, combined map-side.
    """
    return df.agg(hash_text(F.sum(row_hash(df.columns))).alias("hash"))


def write_bundle(gas: DataFrame, log: DataFrame, root: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """Write datasets and current health as a new bundle version, then its manifest.

    Rows are range-partitioned by dataset, period, series and region and
    sorted within partitions, so each dataset's files are in period order
    without a single-task sort, however many series share a period. The manifest is written last and names the version,
    so a reader following the newest manifest never sees a partial bundle.
    The datasets' files are compressed, as JSON repeats every column's name in every row.
    The content hash is summed per dataset in the summary aggregate, so it
    costs no extra pass. Returns the per-dataset summary.
    """
    spark = gas.sparkSession
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc)
    version = generated_at.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    path = f"{root}/bundles/{version}"
    rows = gas.withColumn("period", F.date_format("period", "yyyy-MM-dd")).withColumn(
        "ingested_at", F.date_format("ingested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    order = ("dataset", "period", "series_id", "region")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("dataset").json(f"{path}/datasets", compression="gzip"))
    current_status(log).write.json(f"{path}/health")
    summary = gas.groupBy("dataset").agg(F.count("*").alias("row_count"), F.min("period").alias("first_period"),
                                         F.max("period").alias("latest_period"), F.sum(row_hash(gas.columns)).alias("_h"))
    summary.write.parquet(f"{path}/summary")
    written = spark.read.parquet(f"{path}/summary")
    digest = written.agg(hash_text(F.sum("_h")).alias("h")).first()["h"]
    manifest = {"bundle_url": f"bundles/{version}", "generated_at": generated_at.isoformat(), "hash": digest}
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.text(
        f"{root}/manifests/{version}")
    return written.drop("_h")


def export_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every curated dataset and current health as a bundle."""
    gas = gas_series(spark, folder)
    generated = gas.agg(F.max("ingested_at").alias("t")).first()["t"]
    return write_bundle(gas, read_table(spark, folder, "health_log"), new_output_dir(spark, "bundle"), generated)
