"""The gas market week by week: storage, rigs, European fill and the supply balance side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasworks.operators.current import current_rows
from gasworks.operators.eu import weighted_fill
from gasworks.operators.series import total_by_max

KEYS = ("dataset", "series_id", "region")
# Column, dataset, series and region of the figures on the same date, and of those of the month.
WEEKLY = (("total_rigs", "baker_hughes_weekly", "bh_rollup_us_total", "United States"),
          ("gas_rigs", "baker_hughes_weekly", "bh_rollup_us_gas", "United States"))
MONTHLY = (("production", "eia_supply", "supply_fpd", "US48"), ("consumption", "eia_supply", "supply_vc0", "US48"),
           ("exports", "eia_lng_exports", "lng_export_total", "ALL"))


def _is(figure: tuple[str, str, str, str]) -> Column:
    return F.struct(*KEYS) == F.struct(*map(F.lit, figure[1:]))


def _side_by_side(rows: DataFrame, figures: tuple[tuple[str, str, str, str], ...], by: Column) -> DataFrame:
    """One row per date with a column for each figure."""
    return rows.groupBy(by.alias("_at")).agg(*[F.max(F.when(_is(x), F.col("value"))).alias(x[0]) for x in figures])


def weekly_market(series: DataFrame) -> DataFrame:
    """One row per week of the national storage total; figures that aren't there are null.

    Rigs and European fill are those of the same date. Production,
    consumption and exports are Bcf a day of the month that holds the date.
    The series are aggregated to one row per date before they are joined.
    """
    totals = total_by_max(series.filter("dataset = 'eia_storage'")).withColumnRenamed("total", "storage")
    week_before = totals.select(F.date_add("period", 7).alias("period"), F.col("storage").alias("_before"))
    wanted = [F.col("dataset").isin(sorted({x[1] for x in figures})) & F.col("series_id").isin([x[2] for x in figures])
              for figures in (WEEKLY, MONTHLY)]
    weekly, monthly = (current_rows(series.filter(rows), KEYS) for rows in wanted)
    month = F.trunc("period", "month")
    days = F.dayofmonth(F.last_day("period"))
    fill = weighted_fill(current_rows(series.filter("dataset = 'gie_agsi'"), ("series_id", "region")))
    return (totals.join(week_before, "period", "left")
            .join(_side_by_side(weekly, WEEKLY, F.col("period")).withColumnRenamed("_at", "period"), "period", "left")
            .join(fill.select("period", F.col("fill").alias("eu_fill")), "period", "left")
            .withColumn("_at", month).join(_side_by_side(monthly, MONTHLY, month), "_at", "left")
            .select("period", "storage", (F.col("storage") - F.col("_before")).alias("storage_change"), "total_rigs",
                    "gas_rigs", "eu_fill", (F.col("production") / 1000.0 / days).alias("production"),
                    (F.col("consumption") / 1000.0 / days).alias("consumption"), (F.col("exports") / days).alias("exports")))
