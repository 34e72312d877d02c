"""Analytics jobs over the curated ``gas_series`` table.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame. Jobs that
the operators define per dataset run over every dataset at once with the
dataset as part of the series key, so the whole table is processed. The
reference time of a run is the latest ``ingested_at`` in the table: the
moment of the newest curated data, which makes results reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasworks.functions.lookups import BASIN_SLUGS, DEFAULT_YOY_TOLERANCE_DAYS, YOY_TOLERANCE_DAYS
from gasworks.operators import (
    asof, eu, exports, history, market, quality, rigs, seasonal, series, storage, supply, validation, windows,
)
from gasworks.operators.current import current_in_one_shuffle, current_rows
from gasworks.operators.divergence import classify_regime as _classify_regime
from gasworks.operators.divergence import storage_divergence as _storage_divergence
from gasworks.tables import gas_series

ALL = ("dataset", "series_id", "region")
BY_ID = ("series_id",)
OUT = ("series_id", "region")


def reference_time(spark: SparkSession, folder: str) -> dt.datetime:
    """Latest ``ingested_at`` of the curated table (one aggregate value)."""
    return gas_series(spark, folder).agg(F.max("ingested_at").alias("t")).first()["t"]


def reference_date(spark: SparkSession, folder: str) -> dt.date:
    """The day of :func:`reference_time` in the session's time zone, whatever this machine's."""
    return gas_series(spark, folder).agg(F.max(F.to_date("ingested_at")).alias("d")).first()["d"]


def _all_current(spark: SparkSession, folder: str) -> DataFrame:
    return current_rows(gas_series(spark, folder), ALL, by_series=True)


def _dataset_current(spark: SparkSession, folder: str, dataset: str, keys=OUT) -> DataFrame:
    return current_rows(gas_series(spark, folder, dataset), keys)


def _yoy_tolerance():
    tol = F.lit(DEFAULT_YOY_TOLERANCE_DAYS)
    for name, days in YOY_TOLERANCE_DAYS.items():
        tol = F.when(F.col("dataset") == name, F.lit(days)).otherwise(tol)
    return tol


# Series selection and ranges ------------------------------------------------

def select_series(spark: SparkSession, folder: str) -> DataFrame:
    """Basin rollup series of the rig dataset, selected by id prefix."""
    rows = _dataset_current(spark, folder, "baker_hughes_weekly")
    return series.select_series(rows, prefix="bh_rollup_basin_").select(*OUT, "period", "value")


def trailing_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every series' current rows of the last 24 months before the reference date."""
    rows = series.trailing_range(_all_current(spark, folder), reference_date(spark, folder), "months", 24)
    return rows.select(*OUT, "period", "value")


def total_by_max(spark: SparkSession, folder: str) -> DataFrame:
    """National storage total per week as the largest reported value."""
    return series.total_by_max(gas_series(spark, folder, "eia_storage"))


def total_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Storage total per week from the preferred total region."""
    return storage.total_by_priority(gas_series(spark, folder, "eia_storage"))


def last_n(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 latest observations of every series."""
    return series.last_n(_all_current(spark, folder), 12, ALL).select(*OUT, "period", "value", "rank")


def align_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Gas rig counts of all listed basins on their common weeks, gaps as zero."""
    members = [f"bh_rollup_basin_{s}_gas" for s in BASIN_SLUGS]
    rows = _dataset_current(spark, folder, "baker_hughes_weekly")
    return series.align_periods(rows, members)


# Row windows ----------------------------------------------------------------

def lag_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Row-lagged changes of every series."""
    out = windows.lag_deltas(_all_current(spark, folder), ALL)
    return out.select(*OUT, "period", "value", "prev_period_1", "change_1", "change_4", "change_12",
                      "change_52", "pct_1", "pct_12")


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Moving average of every series: 12 rows for monthly exports, 4 rows otherwise."""
    rows = _all_current(spark, folder)
    short = windows.moving_average(rows, 4, ALL).withColumnRenamed("ma", "_ma4")
    both = windows.moving_average(short, 12, ALL)
    ma = F.when(F.col("dataset") == "eia_lng_exports", F.col("ma")).otherwise(F.col("_ma4"))
    return both.select(*OUT, "period", "value", ma.alias("ma"))


def rolling_total(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-row total and its change for every series."""
    out = windows.rolling_total(_all_current(spark, folder), ALL)
    return out.select(*OUT, "period", "value", "total_12", "change_12")


def trailing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """52-row minimum, maximum and mean of every series."""
    out = windows.trailing_stats(current_in_one_shuffle(gas_series(spark, folder), ALL), ALL)
    return out.select(*OUT, "period", "value", "min_52", "max_52", "mean_52")


def range_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose latest value breaks out of its prior 52-row range."""
    out = windows.range_breakouts(_all_current(spark, folder), ALL)
    return out.select(*OUT, "period", "value", "prior_min", "prior_max", "breakout")


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Four-row momentum at the latest row of every series."""
    out = windows.momentum(_all_current(spark, folder), ALL)
    return out.select(*OUT, "period", "value", "base", "momentum", "trend")


def downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Plotting subset of the last 730 rows of every series."""
    return windows.downsample(_all_current(spark, folder), ALL).select(*OUT, "period", "value")


# Seasonal and as-of ---------------------------------------------------------

def seasonal_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """ISO-week envelope of every series over the five years before the reference year."""
    out = seasonal.seasonal_envelope(_all_current(spark, folder), reference_date(spark, folder), ALL)
    return out.select(*OUT, "iso_week", "min", "max", "mean", "count", "p25", "p75")


def seasonal_envelope_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The envelope with sketch-based quartiles."""
    out = seasonal.seasonal_envelope_approx(_all_current(spark, folder), reference_date(spark, folder), ALL)
    return out.select(*OUT, "iso_week", "min", "max", "mean", "count", "p25", "p75")


def seasonal_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation's distance from its seasonal mean."""
    out = seasonal.seasonal_deviation(_all_current(spark, folder), reference_date(spark, folder), ALL)
    return out.select(*OUT, "period", "value", "mean", "deviation", "deviation_pct")


def same_week_average(spark: SparkSession, folder: str) -> DataFrame:
    """Same-ISO-week average behind every series' latest row."""
    out = seasonal.same_week_average(_all_current(spark, folder), ALL)
    return out.select(*OUT, "period", "value", "same_week_n", "same_week_avg")


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Year-ago match of every observation with the dataset's tolerance."""
    out = asof.year_over_year(_all_current(spark, folder), _yoy_tolerance(), ALL)
    return out.select(*OUT, "period", "value", "ya_period", "ya_value", "yoy_change", "yoy_pct")


NEAREST_PROBES = (dt.date(2015, 6, 1), dt.date(2020, 2, 29), dt.date(2023, 7, 4), dt.date(2025, 12, 31),
                  dt.date(2026, 3, 15), dt.date(2030, 1, 1))


def nearest_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest observation of every series to a fixed set of probe dates."""
    out = asof.nearest_observation(_all_current(spark, folder), NEAREST_PROBES, ALL)
    return out.select(*OUT, "probe", "period", "value", "distance_days")


# Storage, cover, supply -----------------------------------------------------

def storage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where storage stands against last week, last year and its five-year norm."""
    return storage.storage_report(gas_series(spark, folder, "eia_storage"), reference_date(spark, folder))


def _cover(spark: SparkSession, folder: str) -> DataFrame:
    return storage.days_of_cover(gas_series(spark, folder, "eia_storage"), gas_series(spark, folder, "eia_supply"))


def days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly days of storage cover from prior-year or average consumption."""
    return _cover(spark, folder)


def cover_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Historical cover range and upper median per ISO week."""
    return storage.cover_envelope(_cover(spark, folder), reference_date(spark, folder))


def classify_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Grade of the latest days of cover."""
    cover = _cover(spark, folder)
    return storage.classify_cover(cover, storage.cover_envelope(cover, reference_date(spark, folder)))


def storage_cover_report(spark: SparkSession, folder: str) -> DataFrame:
    """Latest days of cover with that week's historical range and grade."""
    cover = _cover(spark, folder)
    return storage.cover_report(cover, storage.cover_envelope(cover, reference_date(spark, folder)))


def implied_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand implied by production, storage flows and exports, beside the reported consumption."""
    return supply.implied_demand(gas_series(spark, folder, "eia_supply"), gas_series(spark, folder, "eia_lng_exports"))


def weekly_market_table(spark: SparkSession, folder: str) -> DataFrame:
    """Storage, rigs, European fill, production, consumption and exports side by side for every week."""
    return market.weekly_market(gas_series(spark, folder))


def implied_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly implied storage flow per balancing area."""
    return supply.implied_flow(_dataset_current(spark, folder, "eia_supply"))


def balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Latest production and consumption of the lower 48."""
    return supply.balance_report(_dataset_current(spark, folder, "eia_supply"), "US48")


# EU storage -----------------------------------------------------------------

def weighted_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Daily capacity-weighted EU fill."""
    return eu.weighted_fill(_dataset_current(spark, folder, "gie_agsi"))


def lowest_highest(spark: SparkSession, folder: str) -> DataFrame:
    """Listed EU countries with the lowest and highest latest fill."""
    return eu.lowest_highest(_dataset_current(spark, folder, "gie_agsi"))


def classify_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Latest fill grade of every EU reporting entity."""
    return eu.classify_fill(_dataset_current(spark, folder, "gie_agsi"))


def eu_report(spark: SparkSession, folder: str) -> DataFrame:
    """Latest EU weighted fill with change, deviation and extremes."""
    return eu.eu_report(_dataset_current(spark, folder, "gie_agsi"), reference_date(spark, folder))


def storage_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """US versus EU storage deviation as a spread and gauge."""
    return _storage_divergence(gas_series(spark, folder, "eia_storage"),
                               _dataset_current(spark, folder, "gie_agsi"), reference_date(spark, folder))


def classify_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Transatlantic storage regime label."""
    return _classify_regime(storage_divergence(spark, folder))


# LNG exports ----------------------------------------------------------------

def _exports(spark: SparkSession, folder: str) -> DataFrame:
    return _dataset_current(spark, folder, "eia_lng_exports", BY_ID)


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly export shares by destination region over 36 months."""
    return exports.share_of_total(_exports(spark, folder)).select("period", "region", "share")


def cumulative_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked export share bounds per month."""
    return exports.cumulative_shares(exports.share_of_total(_exports(spark, folder)))


def share_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Leading export region, Europe and Asia shares and the biggest mover."""
    return exports.share_leaders(exports.share_of_total(_exports(spark, folder)))


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Latest monthly LNG export total with its changes."""
    return exports.export_report(_exports(spark, folder))


# Rigs -----------------------------------------------------------------------

def _rigs(spark: SparkSession, folder: str) -> DataFrame:
    return _dataset_current(spark, folder, "baker_hughes_weekly", BY_ID)


def featured_basins(spark: SparkSession, folder: str) -> DataFrame:
    """The featured basins with their kind, latest count, momentum and trajectory."""
    return rigs.featured_basins(_rigs(spark, folder))


def component_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Gas share and mix label of every listed basin."""
    return rigs.component_mix(_rigs(spark, folder))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Largest basin rig moves between the two latest weeks."""
    return rigs.top_movers(_rigs(spark, folder))


def top_k_share(spark: SparkSession, folder: str) -> DataFrame:
    """Six leading gas basins' shares per week over 24 months."""
    return rigs.top_k_share(_rigs(spark, folder))


def basin_share_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked weekly shares of the six leading gas basins, largest total at the bottom."""
    return rigs.basin_share_stack(rigs.top_k_share(_rigs(spark, folder)))


def basin_table(spark: SparkSession, folder: str) -> DataFrame:
    """Basin table with latest count, changes, ranges, breakout and mix."""
    return rigs.basin_table(_rigs(spark, folder))


def rig_report(spark: SparkSession, folder: str) -> DataFrame:
    """Latest US rig counts with changes and a gas signal."""
    return rigs.rig_report(_rigs(spark, folder))


# Quality --------------------------------------------------------------------

def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row, period, series and region summary per curated dataset."""
    return quality.dataset_summary(gas_series(spark, folder))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness of every curated dataset at the reference time."""
    return quality.source_freshness(gas_series(spark, folder), reference_time(spark, folder))


def curated_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How many observations each run revised, per dataset, and by how much."""
    return quality.curated_revisions(gas_series(spark, folder))


def series_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Key figures at the latest row of every series of every dataset."""
    return quality.series_kpis(gas_series(spark, folder))


def point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """What each series' latest figure was on every past Friday, without later knowledge."""
    return history.point_in_time(gas_series(spark, folder))


def validate_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Missing periods, and stored totals that disagree with their parts."""
    return validation.validate(gas_series(spark, folder))
