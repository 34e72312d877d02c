"""Dataset summaries, freshness and per-series key figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasworks.functions.lookups import FRESHNESS_RULES
from gasworks.operators.current import current_rows
from gasworks.operators.windows import latest_stats


def dataset_summary(gas: DataFrame) -> DataFrame:
    """Per dataset: rows, period range, series, regions, rollups, granular rows, destinations.

    Rows are first combined per series (map-side), so the per-dataset step
    counts series without a distinct aggregate and merges small region sets.
    """
    sid = F.col("series_id")
    destination = (sid.startswith("lng_export_") & (sid != "lng_export_total")
                   & ~sid.startswith("lng_export_region_"))
    per_series = gas.groupBy("dataset", "series_id").agg(
        F.count("*").alias("n"), F.min("period").alias("lo"), F.max("period").alias("hi"),
        F.collect_set("region").alias("regions"))
    return per_series.groupBy("dataset").agg(
        F.sum("n").alias("rows"), F.min("lo").alias("first_period"), F.max("hi").alias("latest_period"),
        F.count("*").alias("series"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("regions")))).alias("regions"),
        F.sum(F.when(sid.startswith("bh_rollup_"), F.col("n")).otherwise(0)).alias("rollup_rows"),
        F.sum(F.when(sid.startswith("bh_granular_"), F.col("n")).otherwise(0)).alias("granular_rows"),
        F.count_if(destination).alias("destinations"))


def _rule_date(kind: str, amount: int, period, published):
    if kind == "days":
        return F.date_add(period, amount)
    if kind == "days_after_published":
        return F.date_add(published, amount)
    return F.last_day(F.add_months(period, amount))


def source_freshness(gas: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Publish date, next due date, age and freshness status per dataset at ``as_of``.

    Rules are column expressions per dataset name, so no join is needed. An
    unknown dataset is reported ``fresh`` with null dates.
    """
    latest = gas.groupBy("dataset").agg(F.max("period").alias("latest_period"))
    p = F.col("latest_period")
    published = F.lit(None).cast("date")
    grace = F.lit(None).cast("int")
    critical = F.lit(None).cast("int")
    for name, rule in reversed(list(FRESHNESS_RULES.items())):
        is_it = F.col("dataset") == name
        published = F.when(is_it, _rule_date(*rule["published"], p, None)).otherwise(published)
        grace = F.when(is_it, F.lit(rule["grace"])).otherwise(grace)
        critical = F.when(is_it, F.lit(rule["critical"])).otherwise(critical)
    out = latest.withColumn("published", published)
    next_due = F.lit(None).cast("date")
    for name, rule in reversed(list(FRESHNESS_RULES.items())):
        next_due = F.when(F.col("dataset") == name, _rule_date(*rule["next_due"], p, F.col("published"))).otherwise(next_due)
    out = out.withColumn("next_due", next_due).withColumn("_grace", grace).withColumn("_critical", critical)
    now = F.unix_micros(F.lit(as_of).cast("timestamp")) / 1e6
    age = F.greatest(F.lit(0), F.floor((now - _midnight("published")) / 86400.0)).cast("int")
    until = F.floor((_midnight("next_due") - now) / 86400.0).cast("int")
    out = out.withColumn("age_days", age).withColumn("until_days", until)
    status = (F.when(F.col("until_days").isNull() | (F.col("until_days") >= -F.col("_grace")), F.lit("fresh"))
              .when(F.col("until_days") >= -(F.col("_grace") + F.col("_critical")), F.lit("stale"))
              .otherwise(F.lit("critical")))
    return out.select("dataset", "latest_period", "published", "next_due", "age_days", "until_days",
                      status.alias("status"))


def _midnight(col: str):
    return F.unix_seconds(F.to_timestamp(F.col(col)))


SERIES_OF_DATASET = ("dataset", "series_id", "region")


def series_kpis(gas: DataFrame) -> DataFrame:
    """One row per series of every dataset with its latest key figures.

    Only each series' latest 53 rows are kept before one aggregate per
    series (:func:`latest_stats`), so no frame is evaluated per row.
    """
    keys = SERIES_OF_DATASET
    return latest_stats(current_rows(gas, keys, by_series=True), keys, lags=(1, 52)).select(
        *keys, "period", "value", "change_1", "change_52", "min_52", "max_52", "mean_52", "breakout",
        "momentum", "trend")


def curated_revisions(gas: DataFrame) -> DataFrame:
    """Per dataset and run: observations written, how many revised an earlier run, and by how much.

    An observation is a ``(series_id, region, period)`` of a dataset; its
    value in a run is the largest the run wrote. A run revises it when an
    earlier run wrote another value. Nearly every row is an observation of its
    own, so rows are shuffled and sorted once, which spills, where a hash table
    of all observations in a task would have to fit into memory.
    """
    keys = ("dataset", "series_id", "region", "period")
    largest_first = Window.partitionBy(*keys, "ingested_at").orderBy(F.desc("value"))
    per_run = gas.select(*keys, "ingested_at", "value").repartition(*keys).withColumn(
        "_copy", F.row_number().over(largest_first)).filter("_copy = 1").drop("_copy")
    w = Window.partitionBy(*keys).orderBy("ingested_at")
    prev = F.lag("value").over(w)
    changes = per_run.withColumn("_delta", F.when(prev.isNotNull() & (prev != F.col("value")),
                                                  F.abs(F.col("value") - prev)))
    return changes.groupBy("dataset", "ingested_at").agg(
        F.count("*").alias("observations"), F.count("_delta").alias("revised"),
        F.avg("_delta").alias("mean_abs_revision"), F.max("_delta").alias("max_abs_revision"))
