"""EU storage: capacity-weighted fill, extremes, grades and the EU report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasworks.functions.lookups import EU_COUNTRIES, FILL_LEVEL_BOUNDS
from gasworks.operators.seasonal import with_seasonal_mean
from gasworks.operators.windows import latest_per_series


def _country_series(current: DataFrame, metric: str) -> DataFrame:
    """Rows of the listed countries' ``metric`` series with the list ordinal."""
    order = F.array(*[F.lit(c) for c in EU_COUNTRIES])
    want = F.concat(F.lit("gie_storage_"), F.lower("region"), F.lit(f"_{metric}"))
    return (current.filter(F.col("region").isin(list(EU_COUNTRIES)) & (F.col("series_id") == want))
            .withColumn("ordinal", F.array_position(order, F.col("region"))))


def weighted_fill(current: DataFrame) -> DataFrame:
    """Daily fill as the mean of the listed countries weighted by peak storage.

    The weight table has at most one row per listed country, so it is
    broadcast; only countries reporting on a day enter that day's weights.
    """
    weights = (_country_series(current, "gas_in_storage").groupBy("region")
               .agg(F.max("value").alias("weight")).filter(F.col("weight") > 0))
    fills = _country_series(current, "full_pct").join(F.broadcast(weights), ["region"])
    return (fills.groupBy("period")
            .agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("fill"),
                 F.count("*").cast("int").alias("countries")))


def latest_country_fill(current: DataFrame) -> DataFrame:
    """Each listed country's fill at its own latest period."""
    return latest_per_series(_country_series(current, "full_pct"), ("series_id", "region"))


def lowest_highest(current: DataFrame) -> DataFrame:
    """Lowest fill (ties to the first listed) and highest (ties to the last listed)."""
    latest = latest_country_fill(current)
    key = F.struct(F.col("value"), F.col("ordinal"))
    low = F.min(F.struct(key.alias("k"), F.col("region").alias("r"), F.col("period").alias("p")))
    high = F.max(F.struct(key.alias("k"), F.col("region").alias("r"), F.col("period").alias("p")))
    one = latest.agg(low.alias("lo"), high.alias("hi"), F.count("*").alias("n")).filter(F.col("n") > 0)
    return one.select(F.col("lo.r").alias("lowest"), F.col("lo.k.value").alias("lowest_fill"),
                      F.col("lo.p").alias("lowest_period"), F.col("hi.r").alias("highest"),
                      F.col("hi.k.value").alias("highest_fill"), F.col("hi.p").alias("highest_period"))


def fill_level(col) -> F.Column:
    (low_bound, low), (mid_bound, mid) = FILL_LEVEL_BOUNDS
    return F.when(col < low_bound, F.lit(low)).when(col < mid_bound, F.lit(mid)).otherwise(F.lit("high"))


def classify_fill(current: DataFrame) -> DataFrame:
    """Every reporting entity's latest fill graded low, mid or high."""
    rows = current.filter(F.col("series_id").endswith("_full_pct"))
    latest = latest_per_series(rows, ("series_id", "region"))
    return latest.select("series_id", "region", "period", F.col("value").alias("fill"),
                         fill_level(F.col("value")).alias("level"))


def eu_report(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest weighted fill, its one-row change and seasonal deviation, plus extremes."""
    fill = weighted_fill(current).select("period", F.col("fill").alias("value")).withColumn("_s", F.lit("eu"))
    w = Window.partitionBy("_s").orderBy("period")
    rows = with_seasonal_mean(fill.withColumn("change_1", F.col("value") - F.lag("value").over(w)), as_of, ("_s",))
    whole = Window.partitionBy("_s")
    latest = (rows.withColumn("_max", F.max("period").over(whole)).withColumn("_n", F.count("*").over(whole))
              .filter((F.col("period") == F.col("_max")) & (F.col("_n") >= 2)))
    ext = lowest_highest(current).select("lowest", "highest")
    return (latest.join(F.broadcast(ext), how="left")
            .select("period", F.col("value").alias("fill"), "change_1", F.col("mean").alias("seasonal_mean"),
                    (F.col("value") - F.col("mean")).alias("deviation"), "lowest", "highest"))
