"""Nearest-observation (as-of) matching without a range join.

Where each row brings its own probe date, probes and observations of a series
are unioned and ordered by date; a running ``last(ignorenulls)`` in each
direction gives the nearest observation at or before and at or after every
probe. Both windows share the series partitioning, so the plan has one shuffle
and two sorts, and no per-series cross product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasworks.functions.dates import year_ago
from gasworks.operators.current import SERIES_KEYS


def _match(both: DataFrame, keys: Sequence[str], probe_cols: Sequence[str], before_col: str | None) -> DataFrame:
    """Resolve unioned observation (``_kind`` 0) and probe (``_kind`` 1) rows to nearest matches."""
    run = Window.unboundedPreceding
    fwd = Window.partitionBy(*keys).orderBy("_t", "_kind").rowsBetween(run, 0)
    bwd = Window.partitionBy(*keys).orderBy(F.desc("_t"), "_kind").rowsBetween(run, 0)
    both = (both.withColumn("_before", F.last("_obs", ignorenulls=True).over(fwd))
            .withColumn("_after", F.last("_obs", ignorenulls=True).over(bwd))
            .filter(F.col("_kind") == 1))
    return _closer(both.select(*keys, "_t", "_before", "_after", *[F.col(f"_probe.{c}").alias(c) for c in probe_cols]), before_col)


def _closer(out: DataFrame, before_col: str | None) -> DataFrame:
    """Choose between the observations before and after ``_t``; ties go to the earlier one."""
    after_ok = F.col("_after").isNotNull()
    before_ok = F.col("_before").isNotNull()
    if before_col is not None:
        after_ok = after_ok & (F.col("_after.p") < F.col(before_col))
        before_ok = before_ok & (F.col("_before.p") < F.col(before_col))
    d_before = F.datediff(F.col("_t"), F.col("_before.p"))
    d_after = F.datediff(F.col("_after.p"), F.col("_t"))
    use_before = before_ok & (~after_ok | (d_before <= d_after))
    use_after = after_ok & ~use_before
    out = (out.withColumn("match_period", F.when(use_before, F.col("_before.p")).when(use_after, F.col("_after.p")))
           .withColumn("match_value", F.when(use_before, F.col("_before.v")).when(use_after, F.col("_after.v")))
           .withColumn("distance_days", F.abs(F.datediff(F.col("match_period"), F.col("_t")))))
    return out.drop("_t", "_before", "_after")


def _observation(period, value):
    return F.struct(period.alias("p"), value.alias("v"))


def nearest_rows(data: DataFrame, probes: DataFrame, keys: Sequence[str], probe_col: str,
                 before_col: str | None = None) -> DataFrame:
    """Attach to each probe row the nearest observation of its series.

    ``data`` has ``keys``, ``period`` and ``value``; ``probes`` has ``keys``,
    ``probe_col`` and any other columns, which are kept. Ties go to the
    earlier observation. When ``before_col`` names a probe column, only
    observations strictly before it are candidates. Adds ``match_period``,
    ``match_value`` and ``distance_days``.
    """
    probe_cols = [c for c in probes.columns if c not in keys]
    obs = data.select(*keys, F.col("period").alias("_t"), F.lit(0).alias("_kind"),
                      _observation(F.col("period"), F.col("value")).alias("_obs"))
    prb = probes.select(*keys, F.col(probe_col).alias("_t"), F.lit(1).alias("_kind"),
                        F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"))
    return _match(obs.unionByName(prb, allowMissingColumns=True), keys, probe_cols, before_col)


def nearest_to_shifted(rows: DataFrame, target, keys: Sequence[str], before_own: bool) -> DataFrame:
    """Each row's nearest observation to ``target`` (a date expression of the row).

    Every row yields its observation and its probe through one ``explode``,
    so the input is evaluated once. With ``before_own`` only observations
    strictly before the row's own period are candidates. Keeps ``period``
    and ``value`` and adds the match columns.
    """
    obs_type = "struct<p:date,v:double>"
    probe = F.struct(F.col("period").alias("period"), F.col("value").alias("value"))
    items = F.array(
        F.struct(F.col("period").alias("_t"), F.lit(0).alias("_kind"),
                 _observation(F.col("period"), F.col("value")).alias("_obs"),
                 F.lit(None).cast("struct<period:date,value:double>").alias("_probe")),
        F.struct(target.alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast(obs_type).alias("_obs"),
                 probe.alias("_probe")))
    both = rows.select(*keys, F.explode(items).alias("_e")).select(*keys, "_e.*")
    return _match(both, keys, ["period", "value"], "period" if before_own else None)


def nearest_observation(rows: DataFrame, probes: Sequence[dt.date],
                        keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """For each series and probe date, the observation closest in time.

    One aggregate per series finds the last observation up to each probe and
    the first from it on, so no row is sorted or copied for the probes.
    """
    own, period = _observation(F.col("period"), F.col("value")), F.col("period")
    found = rows.groupBy(*keys).agg(F.array(*[F.struct(
        F.lit(d).alias("probe"), F.max(F.when(period.isNull() | (period <= F.lit(d)), own)).alias("_before"),
        F.min(F.when(period >= F.lit(d), own)).alias("_after")) for d in probes]).alias("_probes"))
    out = _closer(found.select(*keys, F.inline("_probes")).withColumn("_t", F.col("probe")), None)
    return out.select(*keys, "probe", F.col("match_period").alias("period"),
                      F.col("match_value").alias("value"), F.col("distance_days").cast("int"))


def year_over_year(rows: DataFrame, tolerance_days: int | Column | None,
                   keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per row, the nearest earlier row to the same day one year before.

    The target is the same month and day a year earlier (29 February becomes
    1 March); the match counts only when strictly closer than the tolerance
    (``None`` means unlimited). Adds ``ya_period``, ``ya_value``,
    ``yoy_change`` and ``yoy_pct`` (null on a zero base).

    A year before is 365 or 366 days before, so two range frames find the last
    row up to the target, and the row after that one is the first beyond it.
    All windows share one sort of the rows.
    """
    w = Window.partitionBy(*keys).orderBy("period")
    own = _observation(F.col("period"), F.col("value"))
    seen = rows.select(*keys, "period", "value", F.struct(own.alias("o"), F.lead(own).over(w).alias("next")).alias("_seen"),
                       F.first(own).over(w).alias("_first"))
    series = ", ".join(f"`{key}`" for key in keys)
    short, long = [F.expr(f"last(_seen) over (partition by {series} order by period range between unbounded preceding "
                          f"and {days} preceding)") for days in (365, 366)]
    seen = seen.select("*", year_ago("period").alias("_t"), short.alias("_short"), long.alias("_long")).withColumn(
        "_last", F.when(F.datediff("period", "_t") == 366, F.col("_long")).otherwise(F.col("_short")))
    out = _closer(seen.select(
        *keys, "_t", F.col("_last.o").alias("_before"),
        F.when(F.col("_last").isNull(), F.col("_first")).otherwise(F.col("_last.next")).alias("_after"), "period", "value"), "period")
    if tolerance_days is None:
        ok = F.col("match_period").isNotNull()
    else:
        tol = tolerance_days if isinstance(tolerance_days, Column) else F.lit(tolerance_days)
        ok = F.col("distance_days") < tol
    out = (out.withColumn("ya_period", F.when(ok, F.col("match_period")))
           .withColumn("ya_value", F.when(ok, F.col("match_value")))
           .withColumn("yoy_change", F.col("value") - F.col("ya_value")))
    out = out.withColumn("yoy_pct", F.when(F.col("ya_value") != 0, F.col("yoy_change") / F.col("ya_value") * 100.0))
    return out.drop("match_period", "match_value", "distance_days")
