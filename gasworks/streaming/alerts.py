"""Alert deduplication over a stream of attempts that arrive in any order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasworks.operators.alerts import LEDGER_RETENTION_DAYS, dedup_alerts
from gasworks.streaming.common import run_available, write_batch
from gasworks.streaming.keyed import KeyedTable

TABLES = {
    "decisions": "attempt_id bigint, dedup_key string, decision string",
    "outbox": "attempt_id bigint, dedup_key string, attempted_at timestamp, html_body string",
    "ledger": "dedup_key string, sent_at timestamp",
}


def _table(spark: SparkSession, root: str, name: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/{name}", ("dedup_key",), TABLES[name])


def dedup_alerts_stream(attempts: DataFrame, ledger: DataFrame, root: str) -> None:
    """Log each batch of attempts and decide the keys that it touches anew.

    An attempt that arrives late can change later decisions of its key, so
    these come from the key's whole logged history by the batch operator.
    Decisions, the outbox of sent attempts and the ledger of last sends are
    stored tables in which the touched keys are replaced; sends that no longer
    hold leave the outbox, and ledger entries leave it 30 days after the
    last attempt of all.
    """
    spark = attempts.sparkSession

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{root}/attempts", batch_id)
        logged = spark.read.schema(attempts.schema).parquet(f"{root}/attempts")
        touched = spark.read.parquet(f"{root}/attempts/batch={batch_id}").select("dedup_key").distinct()
        history = logged.join(touched, "dedup_key", "left_semi")
        path = f"{root}/decided/{batch_id}-{uuid.uuid4().hex[:12]}"
        dedup_alerts(history, ledger).write.parquet(path)
        decided = spark.read.parquet(path)
        _table(spark, root, "decisions").replace(touched, decided, batch_id)
        sent = decided.filter("decision = 'sent'").join(history, ["attempt_id", "dedup_key"])
        _table(spark, root, "outbox").replace(touched, sent, batch_id)

        held = _table(spark, root, "ledger")
        horizon = F.lit(logged.agg(F.max("attempted_at")).first()[0]) - F.expr(f"INTERVAL {LEDGER_RETENTION_DAYS} DAYS")
        before = ledger.select("dedup_key", "sent_at")
        first = before if batch_id == 0 else before.join(touched, "dedup_key", "left_semi")
        last = first.unionByName(sent.select("dedup_key", F.col("attempted_at").alias("sent_at"))).groupBy("dedup_key").agg(
            F.max("sent_at").alias("sent_at"))
        expired = held.read().filter(F.col("sent_at") < horizon).select("dedup_key")
        held.replace(touched.union(expired).union(last.select("dedup_key")), last.filter(F.col("sent_at") >= horizon), batch_id)

    run_available(attempts.writeStream.foreachBatch(sink), f"{root}/_ck_dedup")


def dedup_alerts_result(spark: SparkSession, root: str) -> DataFrame:
    """Each attempt's decision as of the last finished batch."""
    return _table(spark, root, "decisions").read()


def outbox(spark: SparkSession, root: str) -> DataFrame:
    """The attempts to send, each once; a send that a late attempt has overruled is gone."""
    return _table(spark, root, "outbox").read()


def current_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The last send of each key."""
    return _table(spark, root, "ledger").read()
