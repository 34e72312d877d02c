"""Checks of the curated table: missing periods, and totals that disagree with their parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasworks.operators.current import current_rows

SERIES = ("dataset", "series_id", "region")
# How often each dataset reports.
STEPS = {"gie_agsi": "day", "eia_storage": "week", "baker_hughes_weekly": "week", "eia_supply": "month",
         "eia_lng_exports": "month"}
SPARSE = r"^(bh_granular_|bh_rollup_basin_|lng_export_(?!total$))"  # series in which gaps are normal
# Each total, the series that add up to it, how many of those must be present, and what rounding allows.
TOTALS = (
    ("lng_export_total", r"^lng_export_region_", 1, 0.00025),
    ("bh_rollup_na_total", r"^bh_rollup_(us|canada)_total$", 2, 0.0),
)


def missing_periods(current: DataFrame) -> DataFrame:
    """Days, weeks or months without a row between the first and last row of a series: (series, period).

    Each row looks at its successor, so only gaps are expanded. A week or month is named by its first day.
    """
    step = F.create_map(*[F.lit(x) for pair in STEPS.items() for x in pair])[F.col("dataset")]
    start = (F.when(F.col("_step") == "week", F.date_trunc("week", "period"))
             .when(F.col("_step") == "month", F.date_trunc("month", "period")).otherwise(F.col("period")).cast("date"))
    held = (current.withColumn("_step", step).filter(F.col("_step").isNotNull() & ~F.col("series_id").rlike(SPARSE))
            .select(*SERIES, "_step", start.alias("_start")).distinct())
    after = held.withColumn("_next", F.lead("_start").over(Window.partitionBy(*SERIES).orderBy("_start")))

    def gap(step_sql: str):
        first, last = F.expr(f"_start + INTERVAL {step_sql}").cast("date"), F.expr(f"_next - INTERVAL {step_sql}").cast("date")
        return F.when(first <= last, F.sequence(first, last, F.expr(f"INTERVAL {step_sql}")))

    gaps = F.when(F.col("_step") == "day", gap("1 DAY")).when(F.col("_step") == "week", gap("7 DAYS")).otherwise(gap("1 MONTH"))
    return after.select(*SERIES, F.explode(gaps).alias("period"))


def unbalanced_totals(current: DataFrame) -> DataFrame:
    """Current totals that differ from the sum of their parts in the same period: (series, period, expected, found)."""
    found = []
    for total, parts, least, allowed in TOTALS:
        sums = (current.filter(F.col("series_id").rlike(parts)).groupBy("dataset", "period")
                .agg(F.sum("value").alias("expected"), F.count_distinct("series_id").alias("_n")).filter(F.col("_n") >= least))
        found.append(current.filter(F.col("series_id") == total).join(sums, ["dataset", "period"])
                     .filter(F.abs(F.col("value") - F.col("expected")) > allowed)
                     .select(*SERIES, "period", "expected", F.col("value").alias("found")))
    return found[0].unionByName(found[1])


def validate(rows: DataFrame) -> DataFrame:
    """One row per problem of the current rows: ``missing`` periods and ``unbalanced`` totals."""
    current = current_rows(rows, SERIES)
    missing = missing_periods(current).select(*SERIES, "period", F.lit("missing").alias("problem"),
                                              F.lit(None).cast("double").alias("expected"), F.lit(None).cast("double").alias("found"))
    return missing.unionByName(unbalanced_totals(current).withColumn("problem", F.lit("unbalanced")))
