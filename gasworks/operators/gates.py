"""Change gates: which fetch runs to load and which payloads to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasworks.functions.lookups import MIN_PAYLOAD_BYTES

# Per feed: skip an unchanged latest period when the stored run satisfies this.
SKIP_RULES = {
    "eia_supply": ("always", None),
    "eia_storage": ("stored_rows_at_least", 500),
    "eia_lng": ("stored_rows_at_least", 300),
    "gie_agsi": ("rows_within", 10),
}


def content_gate(downloads: DataFrame, min_bytes: int = MIN_PAYLOAD_BYTES) -> DataFrame:
    """Per payload: ``rejected`` when too small, ``skipped`` when unchanged, else ``accepted``.

    Only valid payloads can become the stored one, and a payload equal to
    the stored one does not change it, so the stored hash is always the
    hash of the previous valid payload of the source: a ``lag`` over valid
    payloads within each month, and for the first of a month the last one of
    the months before. Hashes are computed where the bytes are read; the
    shuffle carries 64-character digests, not content.
    """
    rows = downloads.select("download_id", "source", "fetched_at", F.length("content").cast("bigint").alias("n_bytes"),
                            F.sha2("content", 256).alias("sha256"))
    rows = rows.withColumn("_valid", F.col("n_bytes") >= min_bytes).withColumn("_month", F.trunc("fetched_at", "month"))
    keys = ("source", "_valid", "_month")
    months = rows.groupBy(*keys).agg(F.max_by("sha256", F.struct("fetched_at", "download_id")).alias("_last"))
    carried = months.select(*keys, F.lag("_last").over(Window.partitionBy("source", "_valid").orderBy("_month")).alias("_carried"))
    rows = rows.join(carried, [*keys])
    prev = F.coalesce(F.lag("sha256").over(Window.partitionBy(*keys).orderBy("fetched_at", "download_id")), "_carried")
    decision = (F.when(~F.col("_valid"), F.lit("rejected"))
                .when(prev.isNotNull() & (prev == F.col("sha256")), F.lit("skipped"))
                .otherwise(F.lit("accepted")))
    return rows.select("download_id", "source", decision.alias("decision"), "n_bytes", "sha256", "fetched_at")


def refresh_gate(runs: DataFrame) -> DataFrame:
    """Replay each feed's runs and decide ``load`` or ``skip``.

    The stored state is the last loaded run, and a run is skipped only when
    its latest period equals the stored one, so the stored period is always
    the previous run's: a run whose period changed always loads. The replay
    therefore splits into streaks of runs with an unchanged period, each
    starting with a load. Within a streak the ``always`` rule skips every
    later run, and ``stored rows at least N`` skips a run exactly when an
    earlier run of the streak reached N (the first such run was loaded);
    both are windows. Only ``rows within N`` depends on which runs were
    loaded, so it is folded per streak with ``aggregate``.
    """
    rule_kind = F.lit("never")
    rule_arg = F.lit(None).cast("bigint")
    for feed, (kind, arg) in SKIP_RULES.items():
        rule_kind = F.when(F.col("feed") == feed, F.lit(kind)).otherwise(rule_kind)
        rule_arg = F.when(F.col("feed") == feed, F.lit(arg).cast("bigint")).otherwise(rule_arg)
    by_feed = Window.partitionBy("feed").orderBy("fetched_at", "run_id")
    changed = ~F.lag("latest_period").over(by_feed).eqNullSafe(F.col("latest_period"))
    new_streak = F.coalesce(changed, F.lit(True)) | (F.row_number().over(by_feed) == 1)
    marked = (runs.withColumn("_kind", rule_kind).withColumn("_arg", rule_arg)
              .withColumn("_new", new_streak.cast("int"))
              .withColumn("_streak", F.sum("_new").over(by_feed.rowsBetween(Window.unboundedPreceding, 0))))
    in_streak = Window.partitionBy("feed", "_streak").orderBy("fetched_at", "run_id")
    earlier = in_streak.rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.when(F.col("row_count") >= F.col("_arg"), 1).otherwise(0)).over(earlier)
    skip = (F.when(F.col("_new") == 1, F.lit(False))
            .when(F.col("_kind") == "always", F.lit(True))
            .when(F.col("_kind") == "stored_rows_at_least", F.coalesce(reached == 1, F.lit(False)))
            .otherwise(F.lit(False)))
    windowed = marked.filter(F.col("_kind") != "rows_within").withColumn(
        "decision", F.when(skip, F.lit("skip")).otherwise(F.lit("load")))
    folded = _fold_rows_within(marked.filter(F.col("_kind") == "rows_within"))
    cols = ["run_id", "feed", "latest_period", "row_count", "decision"]
    return windowed.select(*cols).unionByName(folded.select(*cols))


def _fold_rows_within(runs: DataFrame) -> DataFrame:
    """Decisions for feeds that skip when row counts stay within N of the stored run, per streak."""
    per_streak = (runs.groupBy("feed", "_streak", "_arg")
                  .agg(F.sort_array(F.collect_list(F.struct("fetched_at", "run_id", "row_count"))).alias("_runs")))
    init = F.struct(F.lit(None).cast("bigint").alias("stored"),
                    F.array().cast("array<struct<run_id:bigint,decision:string>>").alias("out"))

    def step(acc, r):
        skip = acc["stored"].isNotNull() & (F.abs(r["row_count"] - acc["stored"]) <= F.col("_arg"))
        out = F.array_append(acc["out"], F.struct(r["run_id"].alias("run_id"),
                                                  F.when(skip, F.lit("skip")).otherwise(F.lit("load")).alias("decision")))
        return F.struct(F.when(skip, acc["stored"]).otherwise(r["row_count"]).alias("stored"), out.alias("out"))

    decisions = (per_streak.select(F.explode(F.aggregate("_runs", init, step)["out"]).alias("d"))
                 .select("d.run_id", "d.decision"))
    return runs.join(decisions, ["run_id"])
