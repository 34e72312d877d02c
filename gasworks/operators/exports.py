"""LNG export shares by destination region and the export report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasworks.functions.lookups import EXPORT_REGION_ORDER
from gasworks.operators.asof import year_over_year
from gasworks.operators.windows import rolling_total

TOTAL_SERIES = "lng_export_total"
REGION_PREFIX = "lng_export_region_"


def _region_table() -> tuple[F.Column, F.Column]:
    names = F.array(*[F.lit(r) for r in EXPORT_REGION_ORDER])
    by_series = F.create_map(*[x for r in EXPORT_REGION_ORDER for x in (F.lit(REGION_PREFIX + r.lower()), F.lit(r))])
    return names, by_series


def share_of_total(current: DataFrame, periods: int = 36, min_periods: int = 3) -> DataFrame:
    """Each region's share of total exports over the latest ``periods`` months.

    ``current`` holds one row per (series_id, period). Missing regions and a
    non-positive total give 0; shares summing above 101 are rescaled to 100.
    """
    names, by_series = _region_table()
    w = Window.partitionBy("series_id").orderBy(F.desc("period"))
    totals = (current.filter(F.col("series_id") == TOTAL_SERIES)
              .withColumn("_rn", F.row_number().over(w))
              .withColumn("_n", F.count("*").over(Window.partitionBy("series_id")))
              .filter((F.col("_rn") <= periods) & (F.col("_n") >= min_periods))
              .select("period", F.col("value").alias("total")))
    grid = totals.select("period", "total", F.posexplode(names).alias("ordinal", "region"))
    regions = (current.filter(F.col("series_id").startswith(REGION_PREFIX))
               .select("period", F.element_at(by_series, F.col("series_id")).alias("region"), "value")
               .filter(F.col("region").isNotNull()))
    joined = grid.join(regions, ["period", "region"], "left")
    share = F.when(F.col("value").isNotNull() & (F.col("total") > 0), F.col("value") / F.col("total") * 100.0)
    joined = joined.withColumn("share", F.coalesce(share, F.lit(0.0)))
    total_share = F.sum("share").over(Window.partitionBy("period"))
    scaled = F.when(total_share > 101, F.col("share") * 100.0 / total_share).otherwise(F.col("share"))
    return joined.select("period", "region", scaled.alias("share"), "ordinal")


def stacked_shares(shares: DataFrame, member: str, ordinal: str = "ordinal") -> DataFrame:
    """Lower and upper cumulative share bounds of each member per period, in ``ordinal`` order."""
    w = Window.partitionBy("period").orderBy(ordinal).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("share").over(w), F.lit(0.0))
    return (shares.withColumn("lower", lower).withColumn("upper", F.col("lower") + F.col("share"))
            .select("period", member, "share", "lower", "upper"))


def cumulative_shares(shares: DataFrame) -> DataFrame:
    """Stacked lower and upper share bounds per period in fixed region order."""
    return stacked_shares(shares, "region")


def share_leaders(shares: DataFrame) -> DataFrame:
    """Leading region, Europe and Asia shares with changes, and the biggest mover."""
    w = Window.partitionBy("region").orderBy(F.desc("period"))
    ranked = shares.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    per_region = (ranked.groupBy("region", "ordinal")
                  .agg(F.max(F.when(F.col("_rn") == 1, F.col("period"))).alias("period"),
                       F.max(F.when(F.col("_rn") == 1, F.col("share"))).alias("share"),
                       F.max(F.when(F.col("_rn") == 2, F.col("share"))).alias("prev"))
                  .filter(F.col("prev").isNotNull())
                  .withColumn("change", F.col("share") - F.col("prev")))

    def region_value(name: str, col: str):
        return F.max(F.when(F.col("region") == name, F.col(col)))

    lead = F.max(F.struct(F.col("share"), (-F.col("ordinal")).alias("o"), F.col("region").alias("r")))
    mover = F.max(F.struct(F.abs("change").alias("a"), (-F.col("ordinal")).alias("o"),
                           F.col("region").alias("r"), F.col("change").alias("c")))
    one = per_region.agg(F.max("period").alias("period"), lead.alias("_lead"), mover.alias("_mover"),
                         region_value("Europe", "share").alias("europe_share"),
                         region_value("Europe", "change").alias("europe_change"),
                         region_value("Asia", "share").alias("asia_share"),
                         region_value("Asia", "change").alias("asia_change"),
                         F.count("*").alias("_n"))
    return one.filter(F.col("_n") > 0).select(
        "period", F.col("_lead.r").alias("leader"), F.col("_lead.share").alias("leader_share"),
        "europe_share", "europe_change", "asia_share", "asia_change",
        F.col("_mover.r").alias("mover"), F.col("_mover.c").alias("mover_change"))


def export_report(current: DataFrame, tolerance_days: int = 40) -> DataFrame:
    """Latest monthly total with change, year-over-year and twelve-month total."""
    total = current.filter(F.col("series_id") == TOTAL_SERIES).select("series_id", "period", "value")
    keys = ("series_id",)
    w = Window.partitionBy(*keys).orderBy("period")
    rows = rolling_total(year_over_year(total, tolerance_days, keys), keys)
    rows = rows.withColumn("_prev", F.lag("value").over(w))
    whole = Window.partitionBy(*keys)
    latest = (rows.withColumn("_max", F.max("period").over(whole)).withColumn("_n", F.count("*").over(whole))
              .filter((F.col("period") == F.col("_max")) & (F.col("_n") >= 2)))
    change = F.col("value") - F.col("_prev")
    return latest.select("period", F.col("value").alias("total"), change.alias("change_1"),
                         F.when(F.col("_prev") > 0, change / F.col("_prev") * 100.0).alias("pct_1"),
                         "yoy_change", "total_12", "change_12")
