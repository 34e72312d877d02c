"""Supply balance: implied storage flow and the balance report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasworks.operators.current import current_rows
from gasworks.operators.windows import lag_deltas, latest_per_series

PRODUCTION = "supply_fpd"
CONSUMPTION = "supply_vc0"
SUPPLEMENTAL, WITHDRAWALS, INJECTIONS = "supply_ovi", "supply_saw", "supply_sai"
EXPORTS = "lng_export_total"


def implied_flow(supply_current: DataFrame) -> DataFrame:
    """Per region and month with both sides: production minus consumption in Bcf."""
    both = (supply_current.filter(F.col("series_id").isin(PRODUCTION, CONSUMPTION))
            .groupBy("region", "period")
            .agg(F.max(F.when(F.col("series_id") == PRODUCTION, F.col("value"))).alias("_p"),
                 F.max(F.when(F.col("series_id") == CONSUMPTION, F.col("value"))).alias("_c"))
            .filter(F.col("_p").isNotNull() & F.col("_c").isNotNull()))
    out = both.select("region", "period", (F.col("_p") / 1000.0).alias("production_bcf"),
                      (F.col("_c") / 1000.0).alias("consumption_bcf"))
    out = out.withColumn("implied_bcf", F.col("production_bcf") - F.col("consumption_bcf"))
    return out.withColumn("direction", F.when(F.col("implied_bcf") >= 0, F.lit("net injection"))
                          .otherwise(F.lit("net withdrawal")))


def implied_demand(supply: DataFrame, exports: DataFrame, region: str = "US48") -> DataFrame:
    """Monthly demand in Bcf that production, storage flows and exports leave, beside the reported consumption.

    Only months with all of production, withdrawals, injections and exports
    give a row; supplemental fuels count as 0 where they are missing.
    """
    names = {"production": PRODUCTION, "supplemental": SUPPLEMENTAL, "withdrawals": WITHDRAWALS,
             "injections": INJECTIONS, "reported": CONSUMPTION}
    columns = ("series_id", "period", "ingested_at")
    rows = supply.filter((F.col("region") == region) & F.col("series_id").isin(list(names.values()))).select(
        *columns, (F.col("value") / 1000.0).alias("value")).union(
        exports.filter(F.col("series_id") == EXPORTS).select(*columns, "value"))
    months = current_rows(rows, ("series_id",)).groupBy("period").agg(*[
        F.max(F.when(F.col("series_id") == series, F.col("value"))).alias(name)
        for name, series in (names | {"exports": EXPORTS}).items()])
    implied = (F.col("production") + F.col("supplemental") + F.col("withdrawals") - F.col("injections")
               - F.col("exports"))
    return (months.dropna(subset=["production", "withdrawals", "injections", "exports"])
            .fillna(0.0, ["supplemental"]).withColumn("implied", implied)
            .select("period", "production", "supplemental", "withdrawals", "injections", "exports", "implied", "reported",
                    (F.col("implied") - F.col("reported")).alias("gap")))


def balance_report(supply_current: DataFrame, region: str = "US48") -> DataFrame:
    """Latest production and consumption of one area, each at its own latest month."""
    rows = supply_current.filter(F.col("series_id").isin(PRODUCTION, CONSUMPTION) & (F.col("region") == region))
    latest = latest_per_series(lag_deltas(rows, ("series_id", "region"), lags=(), pct_lags=(12,)),
                               ("series_id", "region"))

    def pick(series: str, col: str):
        return F.max(F.when(F.col("series_id") == series, F.col(col)))

    one = latest.agg(
        pick(PRODUCTION, "period").alias("prod_period"), (pick(PRODUCTION, "value") / 1000.0).alias("production_bcf"),
        pick(PRODUCTION, "pct_12").alias("prod_pct_12"),
        pick(CONSUMPTION, "period").alias("cons_period"), (pick(CONSUMPTION, "value") / 1000.0).alias("consumption_bcf"),
        pick(CONSUMPTION, "pct_12").alias("cons_pct_12"))
    one = one.filter(F.col("prod_period").isNotNull() & F.col("cons_period").isNotNull())
    return one.withColumn("balance_bcf", F.col("production_bcf") - F.col("consumption_bcf"))
