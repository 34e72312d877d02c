"""Rig count sheets: newest workbook rows, granular series and rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasworks.functions.lookups import BASINS, RIG_ROLLUPS, US_COUNTRY, basin_slug
from gasworks.functions.text import finite_number, non_empty

# Dimensions hashed into a granular series id, in hash order.
HASH_DIMENSIONS = ("country", "basin", "county", "drill_for", "location", "trajectory", "state_province")
# Dimensions listed in a granular series name.
NAME_DIMENSIONS = ("country", "basin", "drill_for", "location", "trajectory", "state_province")
ROLLUP_REGIONS = {"us": "United States", "canada": "Canada", "na": "North America"}


def newest_workbook_id(downloads: DataFrame) -> int | None:
    """Download id with the latest fetch time (ties: largest id)."""
    row = downloads.agg(F.max(F.struct("fetched_at", "download_id")).alias("d")).first()["d"]
    return None if row is None else row["download_id"]


def publish_day(col: str = "publish_date"):
    """A datetime cell (``yyyy-MM-dd HH:mm:ss``) or day-first ``d-M-yyyy`` text as a date."""
    c = F.col(col)
    stamp = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                   F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))))
    day_first = F.when(c.rlike(r"^\d{1,2}-\d{1,2}-\d{4}$"), F.try_to_date(c, "d-M-yyyy"))
    return F.coalesce(stamp, day_first)


def rig_count(col: str = "rig_count"):
    """Count text truncated toward zero; empty or non-numeric gives 0."""
    v = finite_number(F.trim(F.col(col)))
    return F.when(v.isNull(), F.lit(0.0)).otherwise(F.when(v < 0, F.ceil(v)).otherwise(F.floor(v)).cast("double"))


def sheet_rows(sheet: DataFrame, workbook_id: int | None) -> DataFrame:
    """Rows of one workbook with ``period`` and ``count``; ``_kept`` is false for bad dates."""
    rows = sheet.filter(F.col("workbook_id") == F.lit(workbook_id))
    return rows.withColumn("period", publish_day()).withColumn("count", rig_count()).withColumn(
        "_kept", F.col("period").isNotNull())


def granular_id(length: int = 8):
    """``bh_granular_`` plus the first hex digits of the MD5 of the pipe-joined dimensions.

    A null cell is written ``None``; text is hashed as given.
    """
    joined = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("None")) for c in HASH_DIMENSIONS])
    return F.concat(F.lit("bh_granular_"), F.substring(F.md5(joined), 1, length))


def granular_rows(kept: DataFrame) -> DataFrame:
    """One row per kept sheet row (repeats kept) with the dimension hash id."""
    region = F.when(non_empty("state_province"), F.col("state_province")).otherwise(F.col("country"))
    name = F.concat_ws(" | ", *[F.coalesce(F.col(c), F.lit("None")) for c in NAME_DIMENSIONS])
    return kept.select("row_num", granular_id().alias("series_id"), name.alias("series_name"), "period",
                       F.col("count").alias("value"), region.alias("region"),
                       F.lit("baker_hughes").alias("source"), F.lit("rigs").alias("unit"))


def rig_breakdown(kept: DataFrame, dimensions: tuple[str, ...] = ("country", "basin", "state_province", "trajectory"),
                  year: int = 364) -> DataFrame:
    """Rigs per date and group, from the first dimension (level 1) down to all of them, with the change in a year.

    A null cell is a group of its own. A group without rows a year earlier
    had 0 rigs then, or null if the sheet has no rows of that date at all.
    """
    below = F.bit_count(F.grouping_id())  # dimensions that a row sums over
    sums = (kept.groupBy("period", *dimensions).agg(F.sum("count").cast("long").alias("rigs"))
            .withColumn("day", F.unix_date("period")))
    levels = sums.rollup("day", *dimensions).agg(
        (len(dimensions) - below).cast("int").alias("level"), F.sum("rigs").alias("rigs")).filter("level > 0")
    ago = Window.partitionBy("level", *dimensions).orderBy("day").rangeBetween(-year, -year)
    dates = sums.select((F.col("day") + year).alias("day")).distinct().withColumn("known", F.lit(0))
    return (levels.withColumn("then", F.sum("rigs").over(ago)).join(dates, "day", "left")
            .withColumn("year_ago", F.when(F.col("known").isNotNull(), F.coalesce("then", "known")))
            .select(F.date_from_unix_date("day").alias("period"), "level", *dimensions, "rigs", "year_ago",
                    (F.col("rigs") - F.col("year_ago")).alias("change")))


def _rollup_sum(country: str, column: str | None, value: str | None):
    cond = F.col("country") == country
    if column is not None:
        cond = cond & (F.col(column) == value)
    return F.sum(F.when(cond, F.col("count")).otherwise(F.lit(0.0)))


def rig_rollups(kept: DataFrame) -> DataFrame:
    """Thirteen national sums per publish date, zero when nothing matches.

    One aggregation pass computes every rule as a conditional sum, and
    ``stack`` turns the columns into rows.
    """
    sums = [_rollup_sum(c, col, v).alias(name) for name, c, col, v in RIG_ROLLUPS]
    wide = kept.groupBy("period").agg(*sums).withColumn("na_total", F.col("us_total") + F.col("canada_total"))
    names = [r[0] for r in RIG_ROLLUPS] + ["na_total"]
    stacked = wide.select("period", F.explode(F.array(*[
        F.struct(F.lit(f"bh_rollup_{n}").alias("series_id"), F.col(n).cast("double").alias("value"),
                 F.lit(ROLLUP_REGIONS[n.split("_")[0]]).alias("region")) for n in names])).alias("r"))
    return stacked.select("r.series_id", "period", "r.value", "r.region")


def basin_rollups(kept: DataFrame) -> DataFrame:
    """Per date and listed US basin with a positive total: total, gas and oil rows."""
    slugs = F.create_map(*[x for b in BASINS for x in (F.lit(b), F.lit(basin_slug(b)))])
    us = kept.filter((F.col("country") == US_COUNTRY) & F.col("basin").isin(list(BASINS)))
    per = (us.groupBy("period", F.element_at(slugs, F.col("basin")).alias("slug"))
           .agg(F.sum("count").alias("total"),
                F.sum(F.when(F.col("drill_for") == "Gas", F.col("count")).otherwise(0.0)).alias("gas"),
                F.sum(F.when(F.col("drill_for") == "Oil", F.col("count")).otherwise(0.0)).alias("oil"))
           .filter(F.col("total") > 0))
    parts = F.array(F.struct(F.lit("").alias("s"), F.col("total").alias("v")),
                    F.struct(F.lit("_gas").alias("s"), F.col("gas").alias("v")),
                    F.struct(F.lit("_oil").alias("s"), F.col("oil").alias("v")))
    rows = per.select("period", "slug", F.explode(parts).alias("p"))
    return rows.select(F.concat(F.lit("bh_rollup_basin_"), F.col("slug"), F.col("p.s")).alias("series_id"),
                       "period", F.col("p.v").cast("double").alias("value"),
                       F.lit(ROLLUP_REGIONS["us"]).alias("region"))


def curate_rigs(kept: DataFrame, run_time: dt.datetime) -> DataFrame:
    """The curated rig dataset: granular rows, national rollups and basin rollups."""
    ingested = F.lit(run_time).cast("timestamp")
    granular = granular_rows(kept).select("source", "series_id", "series_name", "period", "value", "unit",
                                          "region", ingested.alias("ingested_at"))

    def as_curated(df: DataFrame) -> DataFrame:
        return df.select(F.lit("baker_hughes").alias("source"), "series_id",
                         F.initcap(F.replace(F.regexp_replace("series_id", "^bh_rollup_", ""), F.lit("_"), F.lit(" ")))
                         .alias("series_name"), "period", "value", F.lit("rigs").alias("unit"), "region",
                         ingested.alias("ingested_at"))

    return granular.unionByName(as_curated(rig_rollups(kept))).unionByName(as_curated(basin_rollups(kept)))

