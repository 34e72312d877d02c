"""EU storage curation as a stream of landed page responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasworks.sources.feeds import eu_rows
from gasworks.sources.responses import parse_bodies
from gasworks.streaming.common import run_available, write_batch

EU_STREAM_SCHEMA = ("run_id bigint, series_id string, period date, value double, unit string, region string, "
                    "ingested_at timestamp")
RESPONSE_COLUMNS = ("response_id", "run_id", "feed", "request_key", "page", "fetched_at", "file_name",
                    "http_status", "body")


def _previous_pending(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """Responses still waiting after the previous micro-batch (none before the first)."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/pending/b={batch_id - 1}")


def _released(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The entities of runs whose rows earlier micro-batches have written."""
    schema = "run_id bigint, request_key string, batch int"
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/released").filter(F.col("batch") < batch_id)


def _final_groups(responses: DataFrame) -> DataFrame:
    """Per (run_id, request_key): ``final`` when every page 1..last_page is present or any page failed."""
    parsed = parse_bodies(responses)
    bad = (F.col("http_status") != 200) | ~F.col("parsable")
    g = parsed.groupBy("run_id", "request_key").agg(
        F.max(bad.cast("int")).alias("_bad"), F.max(F.col("_body.last_page").try_cast("int")).alias("_last"),
        F.collect_set("page").alias("_pages"))
    complete = F.forall(F.sequence(F.lit(1), F.greatest(F.col("_last"), F.lit(1))),
                        lambda p: F.array_contains("_pages", p))
    return g.select("run_id", "request_key",
                    ((F.col("_bad") > 0) | (F.col("_last").isNotNull() & complete)).alias("final"))


def eu_storage_stream(responses: DataFrame, root: str) -> None:
    """Curate EU pages per finished run as responses stream in.

    A run's rows appear together, once each entity seen has all its pages or a
    failed one. Until then its pages wait in a pending table written per batch
    (the cut of lineage that makes the state durable). Later pages of an entity
    that is done are dropped; an entity first seen later follows on its own. A
    retried batch rewrites the same partitions, so nothing is lost or written
    twice.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = batch.filter(F.col("feed") == "gie_agsi").select(*RESPONSE_COLUMNS)
        pool = _previous_pending(spark, root, batch_id, incoming.schema).select(*RESPONSE_COLUMNS).unionByName(incoming)
        known = _released(spark, root, batch_id).alias("known")
        pool = pool.dropDuplicates(["response_id"]).join(known, (F.col("known.run_id") == pool["run_id"]) & F.col(
            "known.request_key").eqNullSafe(pool["request_key"]), "left_anti").persist()
        # One small row per entity, for which bodies are parsed once. It is counted first, so that the joins below know
        # its size and the bodies need no shuffle to meet it.
        entities = _final_groups(pool).withColumn("final", F.min("final").over(Window.partitionBy("run_id"))).persist()
        entities.count()
        done = pool.join(entities.filter("final"), "run_id", "left_semi")
        rows = eu_rows(done, run_time=None, require_all_pages=True).select(
            "run_id", "series_id", "period", "value", "unit", "region", "ingested_at")
        (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{root}/curated"))
        waiting = pool.join(entities.filter("not final"), "run_id", "left_semi")
        waiting.write.mode("overwrite").parquet(f"{root}/pending/b={batch_id}")
        write_batch(entities.filter("final").select("run_id", "request_key"), f"{root}/released", batch_id)
        entities.unpersist()
        pool.unpersist()

    run_available(responses.writeStream.foreachBatch(sink), f"{root}/_ck_eu")


def eu_storage_result(spark: SparkSession, root: str) -> DataFrame:
    """All curated rows written so far by :func:`eu_storage_stream`."""
    try:
        return spark.read.parquet(f"{root}/curated").drop("batch")
    except Exception:
        return spark.createDataFrame([], EU_STREAM_SCHEMA)
