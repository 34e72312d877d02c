"""Run-health state, the failure digest and the hourly watchdog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasworks.functions.text import html_escape

RUN_ORDER = ("timestamp_utc", "run_id")
HEALTH_STATE_COLUMNS = ("source", "status", "timestamp_utc", "error", "metadata", "prev_status",
                        "prev_timestamp_utc")


def health_state(log: DataFrame) -> DataFrame:
    """Current and previous record per source, by timestamp then run id.

    ``row_number() <= 2`` lets Spark keep two rows per source in each task
    before the final window (a window group limit).
    """
    w = Window.partitionBy("source").orderBy(*[F.desc(c) for c in RUN_ORDER])
    top = log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)

    return top.groupBy("source").agg(
        *[F.max(F.when(F.col("_rn") == 1, F.col(c))).alias(c) for c in ("status", "timestamp_utc", "error", "metadata")],
        F.max(F.when(F.col("_rn") == 2, F.col("status"))).alias("prev_status"),
        F.max(F.when(F.col("_rn") == 2, F.col("timestamp_utc"))).alias("prev_timestamp_utc"))


def current_status(log: DataFrame) -> DataFrame:
    """The current record per source (greatest timestamp, then run id)."""
    latest = F.max(F.struct(*RUN_ORDER, "status", "error", "metadata")).alias("c")
    return log.groupBy("source").agg(latest).select(
        "source", "c.status", "c.timestamp_utc", "c.run_id", "c.error", "c.metadata")


def failure_digest(log: DataFrame, max_chars: int = 200) -> DataFrame:
    """Sources currently failed, in name order, with a cut and escaped error.

    The failing sources form one short list (at most one entry per source),
    which is sorted as one array to number the lines.
    """
    failing = current_status(log).filter(F.col("status") == "failed").select(
        "source", html_escape(F.substring(F.coalesce("error", F.lit("")), 1, max_chars)).alias("error"))
    listed = failing.agg(F.sort_array(F.collect_list(F.struct("source", "error"))).alias("_l"))
    return listed.select(F.posexplode("_l").alias("_i", "_e")).select(
        "_e.source", "_e.error", (F.col("_i") + 1).cast("int").alias("rank"))


def digest_text(digest: DataFrame) -> DataFrame:
    """The digest as one HTML text block (one row; none when nothing fails)."""
    lines = F.sort_array(F.collect_list(F.struct("rank", F.concat(F.lit("<b>"), F.col("source"), F.lit("</b>: "),
                                                                   F.col("error")).alias("line"))))
    return (digest.agg(lines.alias("_l"), F.count("*").alias("_n")).filter(F.col("_n") > 0)
            .select(F.concat(F.lit("<b>Failing sources</b>\n"),
                             F.array_join(F.transform("_l", lambda x: x["line"]), "\n")).alias("digest")))


def outages(log: DataFrame) -> DataFrame:
    """Every unbroken sequence of failed runs of a source; any other status ends it.

    Outages are numbered by a running count of their beginnings: within each
    day of a source, plus the counts of its earlier days. So only one row per
    day of a source is ordered over the whole log.
    """
    failed, run = F.col("status") == "failed", F.struct(*RUN_ORDER)
    ordered = Window.partitionBy("source", "day").orderBy(*RUN_ORDER)
    runs = (log.select("source", *RUN_ORDER, "error", failed.alias("failed"), F.to_date("timestamp_utc").alias("day"))
            .withColumn("before", F.lag("failed").over(ordered)))
    begins = (F.col("failed") & ~F.col("before")).cast("long")  # null for the first run of a day
    earlier = Window.partitionBy("source").orderBy("day")
    days = (runs.groupBy("source", "day").agg(F.sum(begins).alias("n"), F.min_by("failed", run).alias("first"),
                                              F.max_by("failed", run).alias("last"))
            .withColumn("day_before", F.coalesce(F.lag("last").over(earlier), F.lit(False)))
            .withColumn("n", F.coalesce("n", F.lit(0)) + (F.col("first") & ~F.col("day_before")).cast("long"))
            .withColumn("offset", F.sum("n").over(earlier) - F.col("n")).select("source", "day", "day_before", "offset"))
    numbered = (runs.join(days, ["source", "day"]).withColumn("before", F.coalesce("before", "day_before"))
                .withColumn("outage", F.col("offset") + F.sum(begins).over(ordered)))
    first = F.min(F.when(F.col("failed"), F.struct(*RUN_ORDER, "error")))
    ended = F.min(F.when(~F.col("failed"), F.col("timestamp_utc")))
    found = numbered.filter("failed or before").groupBy("source", "outage").agg(
        first.alias("first"), ended.alias("ended_at"), F.count_if("failed").alias("failed_runs"))
    hours = (F.unix_micros("ended_at") - F.unix_micros("first.timestamp_utc")) / 3.6e9
    return found.select("source", F.col("first.run_id").alias("first_run_id"), F.col("first.timestamp_utc").alias(
        "started_at"), "ended_at", hours.alias("hours"), "failed_runs", F.col("first.error").alias("first_error"))


def failing_after_each_record(log: DataFrame) -> DataFrame:
    """For every record, how many sources are failing right after it.

    Each record contributes +1 when its source turns failed and -1 when it
    recovers. The running total over time is a two-level prefix sum: within
    each hour (windows partitioned by hour) plus the totals of all earlier
    hours. Only the hourly totals, one row per hour of the calendar span,
    are ordered globally.
    """
    by_source = Window.partitionBy("source").orderBy(*RUN_ORDER)
    failed = (F.col("status") == "failed").cast("int")
    rec = (log.select("source", "run_id", "timestamp_utc", failed.alias("_f"))
           .withColumn("_delta", F.col("_f") - F.coalesce(F.lag("_f").over(by_source), F.lit(0)))
           .withColumn("hour", F.date_trunc("hour", "timestamp_utc")))
    hourly = rec.groupBy("hour").agg(F.sum("_delta").alias("_h"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hourly.select("hour", F.coalesce(F.sum("_h").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("hour").orderBy(*RUN_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    return (rec.join(offsets, ["hour"])
            .withColumn("failing", (F.col("_offset") + F.sum("_delta").over(within)).cast("int"))
            .select("source", "run_id", "timestamp_utc", "hour", "failing"))


def health_watchdog(log: DataFrame) -> DataFrame:
    """At most one alert per UTC hour in which some source is failing after a record."""
    rec = failing_after_each_record(log).filter(F.col("failing") > 0)
    first = rec.groupBy("hour").agg(F.min(F.struct(*RUN_ORDER, "failing")).alias("f"))
    return first.select(
        F.concat(F.lit("health_snapshot_"), F.date_format("hour", "yyyy-MM-dd-HH")).alias("dedup_key"),
        "hour", F.col("f.timestamp_utc").alias("first_at"), F.col("f.failing").alias("failing"))
