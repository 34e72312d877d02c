"""Resolve repeated and revised observations to one current row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEYS = ("series_id", "region")


def current_rows(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, by_series: bool = False) -> DataFrame:
    """One row per ``(keys, period)``: the largest value of the latest run.

    Two hash aggregations: the first keeps the largest value per run
    (``ingested_at``), which collapses exact copies and same-run duplicates;
    run times are then unique per ``(keys, period)``, so ``max_by`` picks
    the latest run's value without ties. Both aggregates combine map-side
    before their shuffles, so a key with very many repeated rows does not
    land whole in one task. A null key (such as a rig row without region)
    is one group.

    With ``by_series`` the per-run rows are shuffled by the series keys, so
    the choice of the latest run and any window over the series that follows
    share one shuffle and one sort, which spills where a hash table would have
    to fit into memory. Use it when series windows follow.
    """
    per_run = df.groupBy(*keys, "period", "ingested_at").agg(F.max("value").alias("value"))
    if by_series:
        latest_first = Window.partitionBy(*keys, "period").orderBy(F.desc("ingested_at"))
        return per_run.repartition(*keys).withColumn("_run", F.row_number().over(latest_first)).filter("_run = 1").select(
            *keys, "period", F.when(F.col("ingested_at").isNotNull(), F.col("value")).alias("value"))
    return per_run.groupBy(*keys, "period").agg(F.max_by("value", "ingested_at").alias("value"))


def current_in_one_shuffle(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The rows of ``current_rows``, for windows over long series: all share one shuffle and one sort.

    Copies of a row are shuffled too, so this pays where most rows are current.
    """
    latest_first = Window.partitionBy(*keys, "period").orderBy(F.desc("ingested_at"), F.desc("value"))
    return df.select(*keys, "period", "ingested_at", "value").repartition(*keys).withColumn(
        "_run", F.row_number().over(latest_first)).filter("_run = 1").select(
        *keys, "period", F.when(F.col("ingested_at").isNotNull(), F.col("value")).alias("value"))
