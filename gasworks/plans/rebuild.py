"""Replaying all landed fetch runs into versions of the curated datasets.

Every run that a refresh would have loaded becomes a version of its dataset.
A log holds one entry for each run: what became of it, and where its version
lies. Versions are written before their entries, so a replay that breaks off
changes nothing that readers see, and the next one writes what is missing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasworks.operators import gates
from gasworks.plans.landing import health_records
from gasworks.session import job_dir, new_output_dir
from gasworks.sources import feeds
from gasworks.sources.feeds import CURATED_COLUMNS, CURATED_SCHEMA
from gasworks.sources.responses import run_summary
from gasworks.tables import read_table

LOG_SCHEMA = ("feed string, run_id bigint, fetched_at timestamp, gate string, status string, rows bigint, reason string, "
              "path string, logged_at timestamp")
VERSION_SCHEMA = f"{CURATED_SCHEMA}, feed string, run_id bigint"


def curated_runs(responses: DataFrame) -> DataFrame:
    """The curated rows of every run by itself, with its ``feed`` and ``run_id``."""
    def of(feed: str) -> DataFrame:
        return responses.filter(F.col("feed") == feed)

    run = ("run_id",)
    items = feeds.clean_export_items(of("eia_lng"), run)
    items = items.join(items.groupBy(*run).agg(F.max("period").alias("latest")), [*run])
    parts = {
        "eia_storage": feeds.storage_rows(of("eia_storage"), None, run).filter("_kept"),
        "eia_supply": feeds.supply_rows(of("eia_supply"), None, run).filter("_kept"),
        "eia_lng": feeds.export_rows(items, None, F.col("latest"), by=run),
        "gie_agsi": feeds.eu_rows(of("gie_agsi")),
    }
    rows = None
    for feed, part in parts.items():
        part = part.select(F.lit(feed).alias("feed"), *run, *[c for c in CURATED_COLUMNS if c != "ingested_at"])
        rows = part if rows is None else rows.unionByName(part)
    times = responses.groupBy(*run).agg(F.max("fetched_at").alias("ingested_at"))
    return rows.join(times, [*run])


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The newest entry of every run."""
    try:
        entries = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/_log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)
    newest = F.max_by(F.struct("fetched_at", "gate", "status", "rows", "reason", "path", "logged_at"), "logged_at")
    return entries.groupBy("feed", "run_id").agg(newest.alias("e")).select("feed", "run_id", "e.*")


def read_version(spark: SparkSession, root: str, feed: str, run_id: int | None = None) -> DataFrame:
    """The rows that one run published, by default the feed's last run that published any."""
    published = read_log(spark, root).filter((F.col("feed") == feed) & (F.col("status") == "ok"))
    if run_id is not None:
        published = published.filter(F.col("run_id") == run_id)
    last = published.agg(F.max(F.struct("fetched_at", "run_id", "path")).alias("v")).first()["v"]
    if last is None:
        return spark.createDataFrame([], CURATED_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(last["path"]).filter(
        (F.col("feed") == feed) & (F.col("run_id") == last["run_id"])).select(*CURATED_COLUMNS)


def rebuild(responses: DataFrame, root: str) -> DataFrame:
    """Bring versions and log up to date with the landed runs; (feed, run_id, status, rows, live_run) of each run.

    Runs pass the refresh gate in order of their fetch times. One that the
    gate loads is curated by itself and gives a version unless it has no
    rows. A run that lands late can change what the gate says about those after
    it; only runs without an entry, or whose gate decision changed, are written.
    """
    spark = responses.sparkSession
    folder = new_output_dir(spark, "replay")
    # The gate reads this one row per run several times; written, it takes one pass over the bodies.
    run_summary(responses).withColumnRenamed("rows", "row_count").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    gate = gates.refresh_gate(runs).join(runs.select("run_id", "fetched_at"), ["run_id"])
    logged = read_log(spark, root).select("feed", "run_id", F.col("gate").alias("_logged"))
    gate.join(logged, ["feed", "run_id"], "left").filter(~F.col("decision").eqNullSafe(F.col("_logged"))).drop(
        "_logged").write.parquet(f"{folder}/due")
    due = spark.read.parquet(f"{folder}/due")
    if not due.isEmpty():
        loaded = due.filter("decision = 'load'").select("run_id")
        path = f"{root}/versions/{folder.rsplit('-', 1)[-1]}"
        curated_runs(responses.join(loaded, ["run_id"], "left_semi")).hint("rebalance", "feed", "run_id").write.partitionBy(
            "feed", "run_id").parquet(path)
        written = spark.read.schema(VERSION_SCHEMA).parquet(path).groupBy("feed", "run_id").agg(F.count("*").alias("_n"))
        status = F.when(F.col("decision") == "skip", "skipped").when(F.col("_n") > 0, "ok").otherwise("failed")
        reason = F.when(F.col("status") == "skipped", F.concat(F.lit("content unchanged since "), "latest_period")).when(
            F.col("status") == "failed", F.lit("no curated row"))
        entries = due.join(written, ["feed", "run_id"], "left").withColumn("status", status).select(
            "feed", "run_id", "fetched_at", F.col("decision").alias("gate"), "status", F.coalesce("_n", F.lit(0)).alias("rows"),
            reason.alias("reason"), F.when(F.col("status") == "ok", F.lit(path)).alias("path"),
            F.current_timestamp().alias("logged_at"))
        entries.write.mode("append").parquet(f"{root}/_log")
        recorded = read_log(spark, root).join(due.select("run_id"), ["run_id"], "left_semi")
        health_records(recorded.select(F.col("feed").alias("source"), "status", F.col("fetched_at").alias("timestamp_utc"),
                                       F.col("reason").alias("error"))).write.mode("append").parquet(f"{root}/_health")
    so_far = Window.partitionBy("feed").orderBy("fetched_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    live = F.last(F.when(F.col("status") == "ok", F.col("run_id")), ignorenulls=True).over(so_far)
    return read_log(spark, root).withColumn("live_run", live).select("feed", "run_id", "status", "rows", "live_run")


def rebuild_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all versions of the four datasets that come from landed responses."""
    return rebuild(read_table(spark, folder, "api_responses"), job_dir(spark, "rebuilt", folder))
