"""Storage totals, the storage report, days of cover and the print event."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasworks.functions.dates import iso_week, seasonal_window
from gasworks.functions.lookups import COVER_STATUS_BOUNDS, SUMMED_TOTAL_LABEL, TOTAL_REGION_PRIORITY
from gasworks.functions.text import signed_int
from gasworks.operators.asof import nearest_to_shifted, year_over_year
from gasworks.operators.current import current_rows
from gasworks.operators.seasonal import same_week_average, sorted_quantile, with_seasonal_mean
from gasworks.operators.series import total_by_max
from gasworks.operators.windows import lag_deltas

ONE = ("_series",)


def as_one_series(df: DataFrame, name: str = "total") -> DataFrame:
    """Tag rows of a single derived series so keyed operators apply to it."""
    return df.withColumn("_series", F.lit(name))


def _keep_latest(df: DataFrame, min_rows: int = 1) -> DataFrame:
    w = Window.partitionBy(*ONE)
    return (df.withColumn("_max", F.max("period").over(w)).withColumn("_n", F.count("*").over(w))
            .filter((F.col("period") == F.col("_max")) & (F.col("_n") >= min_rows))
            .drop("_max", "_n"))


def chosen_total_region(storage: DataFrame) -> str | None:
    """First preferred total region present anywhere in the storage rows.

    One tiny aggregate (the best rank present) reaches the driver.
    """
    names = F.array(*[F.lit(r) for r in TOTAL_REGION_PRIORITY])
    best = (storage.filter(F.col("region").isin(list(TOTAL_REGION_PRIORITY)))
            .agg(F.min(F.array_position(names, F.col("region"))).alias("rank")).first()["rank"])
    return None if best is None else TOTAL_REGION_PRIORITY[best - 1]


def total_by_priority(storage: DataFrame) -> DataFrame:
    """Per period, the preferred total region's largest value, else the regional sum."""
    region = chosen_total_region(storage)
    if region is not None:
        return (storage.filter(F.col("region") == region).groupBy("period")
                .agg(F.max("value").alias("total")).withColumn("label", F.lit(region))
                .select("period", "label", "total"))
    summed = current_rows(storage, ("series_id", "region")).groupBy("period").agg(F.sum("value").alias("total"))
    return summed.select("period", F.lit(SUMMED_TOTAL_LABEL).alias("label"), "total")


def storage_report(storage: DataFrame, as_of: dt.date, tolerance_days: int = 10) -> DataFrame:
    """Latest national total against last week, last year and the five-year mean."""
    totals = as_one_series(total_by_max(storage).withColumnRenamed("total", "value"))
    yoy = year_over_year(totals, tolerance_days, ONE)
    rows = with_seasonal_mean(lag_deltas(yoy, ONE, lags=(1,), pct_lags=()), as_of, ONE)
    latest = _keep_latest(rows, min_rows=2)
    flow = (F.when(F.col("change_1") > 0, F.lit("build")).when(F.col("change_1") < 0, F.lit("draw"))
            .otherwise(F.lit("flat")))
    return latest.select(
        "period", F.col("value").alias("total"), "change_1", flow.alias("flow"),
        F.col("mean").alias("seasonal_mean"), (F.col("value") - F.col("mean")).alias("deviation"),
        F.when(F.col("mean") != 0, (F.col("value") - F.col("mean")) / F.col("mean") * 100.0).alias("deviation_pct"),
        "ya_period", F.col("ya_value").alias("ya_total"), "yoy_change")


def storage_print_event(storage: DataFrame, lookback_days: int = 364) -> DataFrame:
    """The weekly storage print for the latest period, when an earlier one exists.

    The total per period comes from :func:`total_by_priority`. A change of
    zero counts as a withdrawal. The year-ago total is the period nearest to
    ``lookback_days`` before, with no tolerance and ties to the earlier one.
    """
    totals = as_one_series(total_by_priority(storage).select("period", F.col("total").alias("value")))
    ya = nearest_to_shifted(totals, F.date_sub("period", lookback_days), ONE, before_own=False).select(
        *ONE, "period", F.col("match_value").alias("ya_total"))
    swa = same_week_average(totals, ONE).select(*ONE, "period", F.col("same_week_avg").alias("avg5"))
    rows = lag_deltas(totals, ONE, lags=(1,), pct_lags=())
    latest = _keep_latest(rows, min_rows=2).join(ya, [*ONE, "period"]).join(swa, [*ONE, "period"])
    direction = F.when(F.col("change_1") > 0, F.lit("injection")).otherwise(F.lit("withdrawal"))
    vs_avg = F.col("value") - F.col("avg5")
    out = latest.select(
        F.concat(F.lit("storage_print_"), F.date_format("period", "yyyy-MM-dd")).alias("dedup_key"),
        "period", F.col("value").alias("total"), F.col("change_1").alias("change"),
        direction.alias("direction"), (F.col("value") - F.col("ya_total")).alias("yoy"), "avg5",
        vs_avg.alias("vs_avg"),
        F.when(F.col("avg5") == 0, F.lit(0.0)).otherwise(vs_avg / F.col("avg5") * 100.0).alias("vs_avg_pct"))
    body = F.concat_ws(
        "", F.lit("<b>Storage print</b> "), F.date_format("period", "yyyy-MM-dd"), F.lit(": "),
        signed_int("change"), F.lit(" Bcf "), F.col("direction"), F.lit(", total "),
        F.format_number("total", 0), F.lit(" Bcf; vs year ago "), F.coalesce(signed_int("yoy"), F.lit("n/a")),
        F.lit(" Bcf; vs 5-yr same week "), F.coalesce(signed_int("vs_avg"), F.lit("n/a")), F.lit(" Bcf"))
    return out.withColumn("html_body", body)


def consumption_daily_use(supply: DataFrame, region: str = "US48") -> DataFrame:
    """Daily consumption in Bcf per month: latest-ingested value / 1000 / days."""
    use = current_rows(supply.filter((F.col("series_id") == "supply_vc0") & (F.col("region") == region)),
                       ("series_id", "region"))
    days = F.dayofmonth(F.last_day("period"))
    return (use.select(F.year("period").alias("y"), F.month("period").alias("m"),
                       (F.col("value") / 1000.0 / days).alias("daily_use"))
            .filter(F.col("daily_use") > 0))


def days_of_cover(storage: DataFrame, supply: DataFrame, region: str = "US48") -> DataFrame:
    """Weekly storage divided by daily use of the same month a year earlier.

    Falls back to the mean daily use of that calendar month over all years.
    The use tables hold one row per month (or calendar month) of the span,
    so they are broadcast; the storage side is never shuffled for the join.
    """
    totals = total_by_max(storage)
    use = consumption_daily_use(supply, region)
    prior = use.groupBy("y", "m").agg(F.max("daily_use").alias("prior_use"))
    monthly = use.groupBy("m").agg(F.avg("daily_use").alias("avg_use"))
    joined = (totals.withColumn("y", F.year("period") - 1).withColumn("m", F.month("period"))
              .join(F.broadcast(prior), ["y", "m"], "left")
              .join(F.broadcast(monthly), ["m"], "left"))
    daily = F.coalesce("prior_use", "avg_use")
    basis = F.when(F.col("prior_use").isNotNull(), F.lit("prior-year")).when(F.col("avg_use").isNotNull(),
                                                                             F.lit("historical-avg"))
    cover = F.try_divide(F.col("total"), daily)
    out = joined.select("period", F.col("total").alias("storage"), daily.alias("daily_use"),
                        cover.alias("cover_days"), basis.alias("basis"))
    return out.filter(F.col("daily_use").isNotNull() & F.col("cover_days").isNotNull()
                      & ~F.isnan("cover_days") & (F.abs("cover_days") != float("inf")))


def cover_envelope(cover: DataFrame, as_of: dt.date) -> DataFrame:
    """Per ISO week over the five years before ``as_of``'s year: range and upper median."""
    lo, hi = seasonal_window(as_of)
    win = cover.filter((F.col("period") >= F.lit(lo)) & (F.col("period") < F.lit(hi)))
    g = win.groupBy(iso_week("period").alias("iso_week")).agg(
        F.min("cover_days").alias("min"), F.max("cover_days").alias("max"),
        F.count("cover_days").alias("count"), F.sort_array(F.collect_list("cover_days")).alias("_s"))
    return g.withColumn("median", sorted_quantile(F.col("_s"), F.col("count"), 0.5)).drop("_s")


def cover_report(cover: DataFrame, envelope: DataFrame) -> DataFrame:
    """The latest days of cover with that week's historical range, the place within it and a grade.

    Without history for the week, the range and the place are null and the grade is normal.
    """
    latest = cover.orderBy(F.desc("period")).limit(1).withColumn("iso_week", iso_week("period"))
    joined = latest.join(envelope.select("iso_week", "min", "median", "max", "count"), ["iso_week"], "left")
    span = F.col("max") - F.col("min")
    position = F.when(F.col("min").isNull(), F.lit(None).cast("double")).when(span == 0, F.lit(0.5)).otherwise(
        (F.col("cover_days") - F.col("min")) / span)
    status = F.when(F.col("position").isNull(), F.lit("normal"))
    for bound, label in COVER_STATUS_BOUNDS:
        status = status.when(F.col("position") < bound, F.lit(label))
    status = status.otherwise(F.lit("comfortable"))
    return joined.withColumn("position", position).select(
        "period", "storage", "daily_use", "cover_days", "basis", "iso_week", F.col("min").alias("cover_min"),
        F.col("median").alias("cover_median"), F.col("max").alias("cover_max"), "count", "position", status.alias("status"))


def classify_cover(cover: DataFrame, envelope: DataFrame) -> DataFrame:
    """Grade the latest cover by its position in that week's historical range."""
    return cover_report(cover, envelope).select("period", "cover_days", "position", "status")
