"""Alert deduplication with a time-to-live counted from the last send."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasworks.session import shared_dir

DAY_MICROS = 86_400_000_000
TTL_DAYS = 7
LEDGER_RETENTION_DAYS = 30


def ttl_bucket(micros: str, ttl: int):
    """Index of the TTL-wide time bucket of a microsecond timestamp (exact integer division)."""
    return F.expr(f"({micros} - pmod({micros}, {ttl})) div {ttl}")


def _successors(deliverable: DataFrame, ttl: int) -> DataFrame:
    """For each deliverable attempt, the first deliverable attempt of its key at or after ``t + ttl``.

    Time is cut into buckets one TTL wide, so the successor lies in the next
    bucket or, failing that, is the first attempt of the first non-empty
    bucket after it. The in-bucket search is an as-of window partitioned by
    ``(key, bucket)``; the bucket-level lookup works on one row per
    non-empty bucket. A key with very many attempts is thus spread over its
    buckets instead of landing in one task.
    """
    first = deliverable.groupBy("dedup_key", "b").agg(F.min(F.struct("t", "id")).alias("first"))
    after = Window.partitionBy("dedup_key").orderBy("b").rangeBetween(2, Window.unboundedFollowing)
    skip = first.select("dedup_key", "b", F.min(F.struct("b", "first")).over(after)["first"].alias("_skip"))
    obs = deliverable.select("dedup_key", F.col("b").alias("c"), F.col("t").alias("_t"), F.lit(0).alias("_k"),
                             F.col("id").alias("_id"), F.struct("t", "id").alias("_obs"))
    probes = deliverable.select("dedup_key", (F.col("b") + 1).alias("c"), (F.col("t") + F.lit(ttl)).alias("_t"),
                                F.lit(1).alias("_k"), F.col("id").alias("_id"))
    w = (Window.partitionBy("dedup_key", "c").orderBy(F.desc("_t"), "_k", F.desc("_id"))
         .rowsBetween(Window.unboundedPreceding, 0))
    found = (obs.unionByName(probes, allowMissingColumns=True)
             .withColumn("_near", F.last("_obs", ignorenulls=True).over(w)).filter(F.col("_k") == 1)
             .select("dedup_key", (F.col("c") - 1).alias("b"), F.col("_id").alias("id"), "_near"))
    return (found.join(skip, ["dedup_key", "b"], "left")
            .select("dedup_key", "id", F.coalesce(F.col("_near.id"), F.col("_skip.id")).alias("nxt")))


def _deliverable(attempts: DataFrame, ttl: int) -> DataFrame:
    return (attempts.filter(F.col("send_ok"))
            .select("dedup_key", F.col("attempt_id").alias("id"), F.unix_micros("attempted_at").alias("t"))
            .withColumn("b", ttl_bucket("t", ttl)))


def send_times(attempts: DataFrame, ledger: DataFrame, ttl_days: int = TTL_DAYS) -> DataFrame:
    """Every successful send of the replay: ``dedup_key``, ``id``, ``t`` (micros), ``b`` (TTL bucket).

    Only deliverable attempts at least a TTL after the ledger's send can
    become sends. Wherever a TTL passes without one, the next one is a send
    whatever came before, so a key's attempts fall into bursts that are
    decided by themselves. Within a burst each further send is the successor
    of the one before (:func:`_successors`), marked by pointer doubling: round
    ``k`` follows pointers that jump ``2^k`` sends. A bucket holds at most one
    send, so a burst within one bucket needs no rounds at all.
    """
    ttl = ttl_days * DAY_MICROS
    shared_dir(attempts.sparkSession)
    last = ledger.groupBy("dedup_key").agg(F.max(F.unix_micros("sent_at")).alias("_ledger"))
    deliverable = _deliverable(attempts, ttl).join(last, ["dedup_key"], "left").filter(
        F.col("_ledger").isNull() | (F.col("t") >= F.col("_ledger") + F.lit(ttl))).drop("_ledger")
    by_bucket = Window.partitionBy("dedup_key").orderBy("b")
    quiet = F.col("_first.t") - F.lag("_last").over(by_bucket) >= F.lit(ttl)
    buckets = (deliverable.groupBy("dedup_key", "b").agg(F.min(F.struct("t", "id")).alias("_first"), F.max("t").alias("_last"))
               .withColumn("_opens", F.coalesce(quiet, F.lit(True)))
               .withColumn("_burst", F.sum(F.col("_opens").cast("int")).over(by_bucket))).checkpoint()
    reached = buckets.filter("_opens").select("dedup_key", F.col("_first.id").alias("id"))
    longest = buckets.groupBy("dedup_key", "_burst").count().agg(F.max("count")).first()[0] or 1
    rounds = math.ceil(math.log2(longest))
    if rounds:
        jump = _successors(deliverable, ttl).select("id", "nxt").checkpoint()
    for left in range(rounds - 1, -1, -1):
        moved = reached.join(jump, ["id"]).filter(F.col("nxt").isNotNull()).select("dedup_key", F.col("nxt").alias("id"))
        reached = reached.unionByName(moved).distinct()
        if left:
            twice = jump.alias("a").join(jump.alias("b"), F.col("a.nxt") == F.col("b.id"), "left")
            jump = twice.select(F.col("a.id").alias("id"), F.col("b.nxt").alias("nxt")).checkpoint()
    return reached.join(deliverable.select("id", "t", "b"), ["id"])


def dedup_alerts(attempts: DataFrame, ledger: DataFrame, ttl_days: int = TTL_DAYS) -> DataFrame:
    """Replay attempts per key: ``sent``, ``suppressed`` or ``failed``.

    An attempt is suppressed while less than ``ttl_days`` have passed since
    the key's last successful send (from the ledger or earlier in the
    replay); suppressed and failed attempts never reset the clock. With the
    sends known (:func:`send_times`), an attempt only needs the send of its
    own and the previous TTL bucket, so the final joins are on
    ``(key, bucket)`` and spread a busy key over its buckets.
    """
    ttl = ttl_days * DAY_MICROS
    sends = send_times(attempts, ledger, ttl_days)
    last = ledger.groupBy("dedup_key").agg(F.max(F.unix_micros("sent_at")).alias("_ledger"))
    rows = (attempts.select("attempt_id", "dedup_key", "send_ok", F.unix_micros("attempted_at").alias("_t"))
            .withColumn("b", ttl_bucket("_t", ttl)))
    same = sends.select("dedup_key", "b", F.col("id").alias("_id0"), F.col("t").alias("_t0"))
    prev = sends.select("dedup_key", (F.col("b") + 1).alias("b"), F.col("id").alias("_id1"), F.col("t").alias("_t1"))
    joined = (rows.join(last, ["dedup_key"], "left").join(same, ["dedup_key", "b"], "left")
              .join(prev, ["dedup_key", "b"], "left"))

    def recent(t_col: str, id_col: str):
        before = (F.col(t_col) < F.col("_t")) | ((F.col(t_col) == F.col("_t")) & (F.col(id_col) < F.col("attempt_id")))
        return F.coalesce(before & (F.col("_t") - F.col(t_col) < F.lit(ttl)), F.lit(False))

    by_ledger = F.coalesce(F.col("_t") - F.col("_ledger") < F.lit(ttl), F.lit(False))
    decision = (F.when(F.col("attempt_id") == F.col("_id0"), F.lit("sent"))
                .when(by_ledger | recent("_t0", "_id0") | recent("_t1", "_id1"), F.lit("suppressed"))
                .when(F.col("send_ok"), F.lit("sent")).otherwise(F.lit("failed")))
    return joined.select("attempt_id", "dedup_key", decision.alias("decision"))


def updated_ledger(attempts: DataFrame, ledger: DataFrame, decisions: DataFrame,
                   retention_days: int = LEDGER_RETENTION_DAYS) -> DataFrame:
    """Last send per key after the replay, pruned of entries older than the retention.

    The retention is counted back from the last attempt of the replay.
    """
    sent = (decisions.filter(F.col("decision") == "sent").join(attempts.select("attempt_id", "attempted_at"),
                                                              ["attempt_id"])
            .select("dedup_key", F.col("attempted_at").alias("sent_at")))
    merged = ledger.select("dedup_key", "sent_at").unionByName(sent).groupBy("dedup_key").agg(
        F.max("sent_at").alias("sent_at"))
    horizon = attempts.agg(F.max("attempted_at").alias("_h"))
    return (merged.join(F.broadcast(horizon), F.col("sent_at") >= F.col("_h") - F.expr(f"INTERVAL {retention_days} DAYS"))
            .select("dedup_key", "sent_at"))


def gate_events(events: DataFrame, ledger: DataFrame, now: dt.datetime, ttl_days: int = TTL_DAYS) -> DataFrame:
    """Mark each event ``suppressed`` when its key was sent less than the TTL before ``now``."""
    recent = (ledger.filter(F.lit(now).cast("timestamp") - F.col("sent_at") < F.expr(f"INTERVAL {ttl_days} DAYS"))
              .select("dedup_key").distinct().withColumn("_recent", F.lit(True)))
    out = events.join(recent, ["dedup_key"], "left")
    return out.withColumn("decision", F.when(F.col("_recent"), F.lit("suppressed")).otherwise(F.lit("queued"))).drop(
        "_recent")
