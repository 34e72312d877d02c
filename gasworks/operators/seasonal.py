"""Seasonal envelopes by ISO week and deviations from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasworks.functions.dates import iso_week, seasonal_window
from gasworks.operators.current import SERIES_KEYS


def _in_window(as_of: dt.date):
    lo, hi = seasonal_window(as_of)
    return (F.col("period") >= F.lit(lo)) & (F.col("period") < F.lit(hi))


def sorted_quantile(sorted_values, n, p: float):
    """Element at 0-based position ``floor(n * p)`` of an ascending array."""
    return F.get(sorted_values, F.floor(n * F.lit(p)).cast("int"))


def seasonal_envelope(rows: DataFrame, as_of: dt.date, keys: Sequence[str] = SERIES_KEYS,
                      quantiles: Sequence[float] = (0.25, 0.75)) -> DataFrame:
    """Per series and ISO week over the five calendar years before ``as_of``'s year.

    Calendar years select the rows and ISO weeks group them, so a daily series
    contributes every day of the week. Quantile ``p`` is the element at
    ``floor(n * p)`` of the sorted values; a group holds at most five years of
    one week (37 daily values), so sorting it in place is bounded.
    """
    win = rows.filter(_in_window(as_of)).withColumn("iso_week", iso_week("period"))
    grouped = win.groupBy(*keys, "iso_week").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"),
        F.count("value").alias("count"), F.sort_array(F.collect_list("value")).alias("_sorted"))
    for p in quantiles:
        grouped = grouped.withColumn(f"p{round(p * 100)}", sorted_quantile(F.col("_sorted"), F.col("count"), p))
    return grouped.drop("_sorted")


def seasonal_envelope_approx(rows: DataFrame, as_of: dt.date, keys: Sequence[str] = SERIES_KEYS,
                             accuracy: int = 10000) -> DataFrame:
    """The envelope with quartiles from ``percentile_approx`` sketches.

    Min, max, count and mean stay exact. The sketch has bounded memory per
    group, for series much longer or more numerous than the span implies.
    """
    win = rows.filter(_in_window(as_of)).withColumn("iso_week", iso_week("period"))
    q = F.percentile_approx("value", [0.25, 0.75], accuracy)
    return (win.groupBy(*keys, "iso_week")
            .agg(F.min("value").alias("min"), F.max("value").alias("max"),
                 F.avg("value").alias("mean"), F.count("value").alias("count"), q.alias("_q"))
            .withColumn("p25", F.col("_q")[0]).withColumn("p75", F.col("_q")[1]).drop("_q"))


def with_seasonal_mean(rows: DataFrame, as_of: dt.date, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add ``iso_week`` and the series' envelope mean for that week.

    A window over ``(keys, iso_week)`` replaces a join to the envelope: the
    rows are shuffled once and each partition holds one week of one series.
    """
    w = Window.partitionBy(*keys, "iso_week")
    inside = F.when(_in_window(as_of), F.col("value"))
    return (rows.withColumn("iso_week", iso_week("period"))
            .withColumn("mean", F.avg(inside).over(w)))


def seasonal_deviation(rows: DataFrame, as_of: dt.date, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Each row's distance from its series' seasonal mean, absolute and in percent."""
    out = with_seasonal_mean(rows, as_of, keys)
    out = out.withColumn("deviation", F.col("value") - F.col("mean"))
    return out.withColumn("deviation_pct", F.when(F.col("mean") != 0, F.col("deviation") / F.col("mean") * 100.0))


def same_week_average(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 5,
                      min_rows: int = 3) -> DataFrame:
    """Latest row per series with the mean of up to ``n`` earlier same-week rows.

    Both windows are partitioned by the series keys first, so one shuffle on
    the keys serves the ISO-week window too. That one sees only the rows of the
    latest row's week.
    """
    latest = F.max("period").over(Window.partitionBy(*keys))
    w = Window.partitionBy(*keys, "iso_week").orderBy("period").rowsBetween(-n, -1)
    out = (rows.withColumn("_latest", latest).withColumn("iso_week", iso_week("period"))
           .filter(F.col("iso_week") == iso_week("_latest"))
           .withColumn("same_week_n", F.count("value").over(w).cast("int"))
           .withColumn("_avg", F.avg("value").over(w))
           .filter(F.col("period") == F.col("_latest")))
    return (out.withColumn("same_week_avg", F.when(F.col("same_week_n") >= min_rows, F.col("_avg")))
            .drop("_latest", "_avg"))
