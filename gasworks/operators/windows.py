"""Row-offset window operators: lags, moving figures, ranges, momentum.

All frames count rows of a series in period order. Series are bounded by
the calendar span of the data (one row per period after current-row
resolution), so a window partition never grows with data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasworks.operators.current import SERIES_KEYS


def _ordered(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("period")


def pct_change(change: Column, base: Column) -> Column:
    """``change / base * 100``; null when the base is 0 or missing."""
    return F.when(base != 0, change / base * 100.0)


def lag_deltas(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS,
               lags: Sequence[int] = (1, 4, 12, 52), pct_lags: Sequence[int] = (1, 12)) -> DataFrame:
    """Changes from ``n`` rows earlier, percent changes and the prior period."""
    w = _ordered(keys)
    out = rows.withColumn("prev_period_1", F.lag("period", 1).over(w))
    for n in sorted(set(lags) | set(pct_lags)):
        out = out.withColumn(f"_lag_{n}", F.lag("value", n).over(w))
    for n in lags:
        out = out.withColumn(f"change_{n}", F.col("value") - F.col(f"_lag_{n}"))
    for n in pct_lags:
        out = out.withColumn(f"pct_{n}", pct_change(F.col("value") - F.col(f"_lag_{n}"), F.col(f"_lag_{n}")))
    return out.drop(*[c for c in out.columns if c.startswith("_lag_")])


def moving_average(rows: DataFrame, n: int, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Mean of the row and the ``n - 1`` before it; null without a full window."""
    frame = _ordered(keys).rowsBetween(1 - n, 0)
    return rows.withColumn("ma", F.when(F.count("value").over(frame) == n, F.avg("value").over(frame)))


def rolling_total(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 12) -> DataFrame:
    """Sum of the last ``n`` rows and its change from the ``n`` rows before."""
    w = _ordered(keys)
    current = w.rowsBetween(1 - n, 0)
    before = w.rowsBetween(1 - 2 * n, -n)
    return (rows.withColumn("total_12", F.sum("value").over(current))
            .withColumn("_rn", F.row_number().over(w))
            .withColumn("change_12", F.when(F.col("_rn") >= 2 * n,
                                            F.col("total_12") - F.sum("value").over(before)))
            .drop("_rn"))


def trailing_stats(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 52) -> DataFrame:
    """Minimum, maximum and mean over the row and up to ``n - 1`` before it."""
    frame = _ordered(keys).rowsBetween(1 - n, 0)
    return (rows.withColumn("min_52", F.min("value").over(frame))
            .withColumn("max_52", F.max("value").over(frame))
            .withColumn("mean_52", F.avg("value").over(frame)))


def latest_per_series(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Keep each series' latest row (computed windows are kept)."""
    latest = F.max("period").over(Window.partitionBy(*keys))
    return rows.withColumn("_latest", latest).filter(F.col("period") == F.col("_latest")).drop("_latest")


def latest_stats(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, lags: Sequence[int] = (1, 4, 12, 52),
                 n: int = 52, min_prior: int = 4, momentum_rows: int = 4, band: float = 1.0) -> DataFrame:
    """Each series' latest row with its lagged changes, ranges, breakout and momentum.

    Only the latest ``max(lags, n) + 1`` rows of a series can matter, so they
    are kept first (``row_number() <= depth``, which Spark applies as a
    window group limit before and after the shuffle) and one aggregate per
    series computes everything from row positions counted back from the
    latest. No sliding frame is evaluated per row.
    Columns: ``period``, ``value``, ``change_<lag>``, ``min_52``, ``max_52``,
    ``mean_52``, ``prior_min``, ``prior_max``, ``breakout``, ``base``,
    ``momentum`` and ``trend``.
    """
    depth = max(max(lags), n, momentum_rows) + 1
    wd = Window.partitionBy(*keys).orderBy(F.desc("period"))
    top = rows.withColumn("_rd", F.row_number().over(wd)).filter(F.col("_rd") <= depth)
    rd, v = F.col("_rd"), F.col("value")
    at = {k: F.max(F.when(rd == k, v)) for k in {1, *[lag + 1 for lag in lags], momentum_rows + 1}}
    prior = (rd >= 2) & (rd <= n + 1)
    agg = top.groupBy(*keys).agg(
        F.max(F.when(rd == 1, F.col("period"))).alias("period"), at[1].alias("value"),
        *[at[lag + 1].alias(f"_v{lag}") for lag in lags],
        F.min(F.when(rd <= n, v)).alias("min_52"), F.max(F.when(rd <= n, v)).alias("max_52"),
        F.avg(F.when(rd <= n, v)).alias("mean_52"),
        F.min(F.when(prior, v)).alias("_pmin"), F.max(F.when(prior, v)).alias("_pmax"),
        F.count(F.when(prior, v)).alias("_pn"),
        at[momentum_rows + 1].alias("_vm"), F.max_by(v, rd).alias("_oldest"))
    for lag in lags:
        agg = agg.withColumn(f"change_{lag}", F.col("value") - F.col(f"_v{lag}"))
    enough = F.col("_pn") >= min_prior
    agg = (agg.withColumn("prior_min", F.when(enough, F.col("_pmin")))
           .withColumn("prior_max", F.when(enough, F.col("_pmax")))
           .withColumn("breakout", F.when(F.col("value") > F.col("prior_max"), F.lit("high"))
                       .when(F.col("value") < F.col("prior_min"), F.lit("low")))
           .withColumn("base", F.coalesce("_vm", "_oldest"))
           .withColumn("momentum", F.col("value") - F.col("base")))
    agg = agg.withColumn("trend", F.when(F.col("momentum") > band, F.lit("accel"))
                         .when(F.col("momentum") < -band, F.lit("decel")).otherwise(F.lit("flat")))
    return agg.drop(*[c for c in agg.columns if c.startswith("_")])


def range_breakouts(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Latest row per series, flagged when outside its prior 52-row range."""
    return latest_stats(rows, keys, lags=(1,))


def momentum(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Latest row per series with its four-row momentum and trend label."""
    return latest_stats(rows, keys, lags=(1,))


def downsample(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, last: int = 730,
               points: int = 200) -> DataFrame:
    """Of each series' last ``last`` rows, every ``step``-th from the oldest.

    ``step = max(1, floor(n / points))``, so 730 rows keep 244.
    """
    wd = Window.partitionBy(*keys).orderBy(F.desc("period"))
    kept = rows.withColumn("_rd", F.row_number().over(wd)).filter(F.col("_rd") <= last)
    n = F.count("*").over(Window.partitionBy(*keys))
    step = F.greatest(F.lit(1), F.floor(n / points))
    return (kept.withColumn("_n", n).withColumn("_step", step)
            .filter(F.pmod(F.col("_n") - F.col("_rd"), F.col("_step")) == 0)
            .drop("_rd", "_n", "_step"))
