"""Event detection, health jobs and alert delivery queues."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasworks.operators import alerts, health, rigs, storage
from gasworks.operators.current import current_rows
from gasworks.session import job_dir, new_output_dir
from gasworks.streaming.keyed import KeyedTable
from gasworks.tables import gas_series, read_table

log = logging.getLogger(__name__)
EVENT_COLUMNS = ("dedup_key", "kind", "period", "html_body")
EVENT_SCHEMA = "dedup_key string, kind string, period date, html_body string"


def _storage_detector(gas: DataFrame) -> DataFrame:
    return storage.storage_print_event(gas.filter(F.col("dataset") == "eia_storage"))


def _rig_detector(gas: DataFrame, threshold: float = 20.0) -> DataFrame:
    rig_rows = current_rows(gas.filter(F.col("dataset") == "baker_hughes_weekly"), ("series_id",))
    return rigs.rig_move_event(rig_rows, threshold)


DETECTORS = (("storage_print", _storage_detector), ("rig_move", _rig_detector))


def detect_all_events(gas: DataFrame, failures: list | None = None, detectors=DETECTORS) -> DataFrame:
    """Union of every detector's events; one that fails is left out and recorded.

    Each detector runs by itself and its events are stored, so an error while
    it runs stops no other. ``failures`` (when given) receives ``(kind, error)``
    of those that failed; they are also written beside the events.
    """
    spark, root = gas.sparkSession, new_output_dir(gas.sparkSession, "events")
    found, failed = spark.createDataFrame([], EVENT_SCHEMA), []
    for kind, detector in detectors:
        try:
            detector(gas).select("dedup_key", F.lit(kind).alias("kind"), "period", "html_body").write.parquet(f"{root}/{kind}")
            found = found.unionByName(spark.read.schema(EVENT_SCHEMA).parquet(f"{root}/{kind}"))
        except Exception as exc:
            log.warning("detector %s failed: %s", kind, exc)
            failed.append((kind, f"{type(exc).__name__}: {exc}"))
    if failed:
        spark.createDataFrame(failed, "kind string, error string").write.parquet(f"{root}/_failures")
        if failures is not None:
            failures.extend(failed)
    return found.dropDuplicates(["dedup_key"])


def compose_alerts(gas: DataFrame, ledger: DataFrame, log_df: DataFrame, now: dt.datetime, include_health: bool = False,
              ttl_days: int = alerts.TTL_DAYS) -> DataFrame:
    """Gate detected events against the ledger and build the message bodies."""
    events = alerts.gate_events(detect_all_events(gas), ledger, now, ttl_days)
    body = F.col("html_body")
    if include_health:
        digest = health.digest_text(health.failure_digest(log_df))
        events = events.join(F.broadcast(digest), how="left")
        body = F.when(F.col("digest").isNotNull(), F.concat(F.col("digest"), F.lit("\n\n"), body)).otherwise(body)
    return events.select("dedup_key", "decision", F.when(F.col("decision") == "queued", body).alias("body"))


def ledger_after_run(ledger: DataFrame, decisions: DataFrame, now: dt.datetime,
                     retention_days: int = alerts.LEDGER_RETENTION_DAYS) -> DataFrame:
    """Ledger with ``sent_at = now`` for queued keys, pruned of entries older than the retention."""
    stamp = F.lit(now).cast("timestamp")
    queued = decisions.filter(F.col("decision") == "queued").select("dedup_key", stamp.alias("sent_at"))
    merged = ledger.select("dedup_key", "sent_at").unionByName(queued).groupBy("dedup_key").agg(
        F.max("sent_at").alias("sent_at"))
    return merged.filter(F.col("sent_at") >= stamp - F.expr(f"INTERVAL {retention_days} DAYS"))


# Jobs ------------------------------------------------------------------------

def storage_print_event(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly storage print alert for the latest period."""
    return _storage_detector(gas_series(spark, folder, "eia_storage"))


def rig_move_event(spark: SparkSession, folder: str) -> DataFrame:
    """The rig move alert for the latest week (threshold 20 rigs)."""
    return _rig_detector(gas_series(spark, folder, "baker_hughes_weekly"))


def detect_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event that fires over the curated data."""
    return detect_all_events(gas_series(spark, folder))


def health_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current and previous health record per source."""
    return health.health_state(read_table(spark, folder, "health_log")).select(*health.HEALTH_STATE_COLUMNS)


def outage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every outage of every source: when it began and ended, its failed runs and first error."""
    return health.outages(read_table(spark, folder, "health_log"))


def failure_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Sources currently failing, with escaped errors."""
    return health.failure_digest(read_table(spark, folder, "health_log"))


def health_watchdog(spark: SparkSession, folder: str) -> DataFrame:
    """One health alert per UTC hour with a failing source."""
    return health.health_watchdog(read_table(spark, folder, "health_log"))


def dedup_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay alert attempts: decisions, updated ledger and outbox.

    Decisions are written once and read back, so the ledger, the outbox and
    the returned rows share one computation.
    """
    attempts = read_table(spark, folder, "alert_attempts")
    ledger = read_table(spark, folder, "alert_ledger")
    root = new_output_dir(spark, "dedup")
    alerts.dedup_alerts(attempts, ledger).write.parquet(f"{root}/decisions")
    decisions = spark.read.parquet(f"{root}/decisions")
    alerts.updated_ledger(attempts, ledger, decisions).write.parquet(f"{root}/ledger")
    (decisions.filter(F.col("decision") == "sent").join(attempts, ["attempt_id", "dedup_key"])
     .select("attempt_id", "dedup_key", "attempted_at", "html_body").write.parquet(f"{root}/outbox"))
    return decisions.select("attempt_id", "dedup_key", "decision")


def alert_run(spark: SparkSession, folder: str) -> DataFrame:
    """Detect, gate against the ledger, queue to the outbox and update the ledger.

    ``now`` is the latest ``ingested_at`` of the curated data. Outbox and
    ledger are kept between runs over the same folder. A run with the same
    ``now`` takes the place of the one before, so it queues nothing twice; a
    later one knows what earlier ones have queued.
    """
    gas = gas_series(spark, folder)
    now, micros = gas.agg(F.max("ingested_at"), F.unix_micros(F.max("ingested_at"))).first()
    root = job_dir(spark, "alerts", folder)
    outbox = KeyedTable(spark, f"{root}/outbox", ("dedup_key", "queued_at"), "dedup_key string, queued_at timestamp, body string")
    earlier = outbox.read().filter(F.unix_micros("queued_at") < micros).select("dedup_key", F.col("queued_at").alias("sent_at"))
    ledger = read_table(spark, folder, "alert_ledger").select("dedup_key", "sent_at").union(earlier)
    path = new_output_dir(spark, "decisions")
    compose_alerts(gas, ledger, read_table(spark, folder, "health_log"), now).write.parquet(path)
    decisions = spark.read.parquet(path)
    queued = decisions.filter(F.col("decision") == "queued").withColumn("queued_at", F.timestamp_micros(F.lit(micros)))
    stale = outbox.read().filter(F.unix_micros("queued_at") == micros).select("dedup_key", "queued_at")
    outbox.replace(queued.select("dedup_key", "queued_at").union(stale), queued, micros)
    kept = KeyedTable(spark, f"{root}/ledger", ("dedup_key",), "dedup_key string, sent_at timestamp")
    after = ledger_after_run(ledger, decisions, now)
    kept.replace(after.select("dedup_key").union(kept.read().select("dedup_key")), after, micros)
    return decisions
