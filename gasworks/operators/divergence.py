"""Transatlantic storage divergence and regime labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasworks.functions.lookups import REGIME_EU_BAND, REGIME_US_BAND
from gasworks.operators.eu import weighted_fill
from gasworks.operators.seasonal import with_seasonal_mean
from gasworks.operators.series import total_by_max


def _latest_signal(series: DataFrame, as_of: dt.date, side: str, percent: bool) -> DataFrame:
    rows = with_seasonal_mean(series.withColumn("_s", F.lit(side)), as_of, ("_s",))
    latest = rows.withColumn("_max", F.max("period").over(Window.partitionBy("_s"))).filter(
        F.col("period") == F.col("_max"))
    if percent:
        signal = F.when(F.col("mean") > 0, (F.col("value") - F.col("mean")) / F.col("mean") * 100.0)
    else:
        signal = F.col("value") - F.col("mean")
    return latest.select("_s", "period", signal.alias("signal"))


def storage_divergence(storage: DataFrame, eu_current: DataFrame, as_of: dt.date) -> DataFrame:
    """US percent deviation versus EU point deviation, as a spread and a 0-100 gauge."""
    us = _latest_signal(total_by_max(storage).withColumnRenamed("total", "value"), as_of, "us", True)
    eu = _latest_signal(weighted_fill(eu_current).select("period", F.col("fill").alias("value")), as_of, "eu", False)
    both = us.unionByName(eu)

    def side(name: str, col: str):
        return F.max(F.when(F.col("_s") == name, F.col(col)))

    one = both.agg(side("us", "signal").alias("us_signal"), side("eu", "signal").alias("eu_signal"),
                   side("us", "period").alias("_us_p"), side("eu", "period").alias("_eu_p"))
    spread = F.coalesce("us_signal", F.lit(0.0)) - F.coalesce("eu_signal", F.lit(0.0))
    gauge = F.greatest(F.lit(0.0), F.least(F.lit(100.0), (spread + 30.0) / 60.0 * 100.0))
    return one.select(F.coalesce("_eu_p", "_us_p").alias("period"), "us_signal", "eu_signal",
                      spread.alias("spread"), gauge.alias("gauge"))


def classify_regime(divergence: DataFrame) -> DataFrame:
    """Label the regime from the US and EU signals of :func:`storage_divergence`."""
    us, eu = F.col("us_signal"), F.col("eu_signal")
    us_loose, us_tight = us > REGIME_US_BAND, us < -REGIME_US_BAND
    eu_loose, eu_tight = eu > REGIME_EU_BAND, eu < -REGIME_EU_BAND

    def both(a, b):
        return F.coalesce(a & b, F.lit(False))

    label = (F.when(both(us_loose, eu_tight), F.lit("Bullish for US LNG exports"))
             .when(both(us_tight, eu_tight), F.lit("Global gas stress"))
             .when(both(us_loose, eu_loose), F.lit("Slack global market"))
             .when(both(us_tight, eu_loose), F.lit("Reverse flow pressure"))
             .otherwise(F.lit("Neutral transatlantic balance")))
    kind = (F.when(both(us_loose, eu_tight), F.lit("bullish"))
            .when(both(us_tight, eu_tight), F.lit("warning"))
            .when(both(us_loose, eu_loose), F.lit("neutral"))
            .when(both(us_tight, eu_loose), F.lit("warning"))
            .otherwise(F.lit("neutral")))
    return divergence.select("period", "us_signal", "eu_signal", label.alias("label"), kind.alias("kind"))
