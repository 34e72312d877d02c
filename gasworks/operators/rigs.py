"""Rig count analytics: basin mix, movers, leading-basin shares, tables, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasworks.functions.lookups import BASIN_SLUGS, FEATURED_BASINS, basin_slug
from gasworks.functions.text import signed_int
from gasworks.operators.exports import stacked_shares
from gasworks.operators.windows import lag_deltas, latest_per_series, latest_stats

BASIN_PREFIX = "bh_rollup_basin_"
US_TOTAL = "bh_rollup_us_total"
KEYS = ("series_id",)


def basin_parts(current: DataFrame) -> DataFrame:
    """Basin rollup rows tagged with ``basin`` slug and ``part`` (total, gas, oil).

    Ids are matched against the listed slugs, since slugs contain underscores.
    """
    pairs = []
    for slug in BASIN_SLUGS:
        for part, suffix in (("total", ""), ("gas", "_gas"), ("oil", "_oil")):
            pairs += [F.lit(f"{BASIN_PREFIX}{slug}{suffix}"), F.struct(F.lit(slug).alias("basin"), F.lit(part).alias("part"))]
    lookup = F.create_map(*pairs)
    tagged = current.withColumn("_bp", F.element_at(lookup, F.col("series_id"))).filter(F.col("_bp").isNotNull())
    return tagged.select("series_id", F.col("_bp.basin").alias("basin"), F.col("_bp.part").alias("part"),
                         "period", "value")


def _mix(total, gas):
    share = F.when(total > 0, F.greatest(F.lit(0.0), F.least(F.lit(100.0), gas / total * 100.0))).otherwise(F.lit(0.0))
    return share


def _mix_label(share):
    return F.when(share >= 70, F.lit("gas")).when(share >= 30, F.lit("mixed")).otherwise(F.lit("oil"))


def _splits_at(latest_totals: DataFrame, parts: DataFrame) -> DataFrame:
    """Attach gas and oil values at each basin's latest total period (0 when missing)."""
    splits = (parts.filter(F.col("part") != "total").groupBy("basin", "period")
              .agg(F.max(F.when(F.col("part") == "gas", F.col("value"))).alias("gas"),
                   F.max(F.when(F.col("part") == "oil", F.col("value"))).alias("oil")))
    out = latest_totals.join(splits, ["basin", "period"], "left")
    return out.withColumn("gas", F.coalesce("gas", F.lit(0.0))).withColumn("oil", F.coalesce("oil", F.lit(0.0)))


def featured_basins(current: DataFrame, trail: int = 12) -> DataFrame:
    """The featured basins with their latest count, its change over four rows and their last ``trail`` counts.

    A basin with fewer rows is compared with its first one; one without rows keeps its place, with nulls.
    """
    listed = current.sparkSession.createDataFrame(
        [(i + 1, name, kind, BASIN_PREFIX + basin_slug(name)) for i, (name, kind) in enumerate(FEATURED_BASINS)],
        "position int, basin string, kind string, series_id string")
    newest = Window.partitionBy(*KEYS).orderBy(F.desc("period"))
    last = (current.filter(F.col("series_id").isin([BASIN_PREFIX + basin_slug(name) for name, _ in FEATURED_BASINS]))
            .withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") <= max(trail, 5))
            .groupBy(*KEYS).agg(F.sort_array(F.collect_list(F.struct("period", "value")), asc=False).alias("_rows")))
    value = F.get("_rows", F.lit(0))["value"]
    change = value - F.get("_rows", F.least(F.size("_rows"), F.lit(5)) - 1)["value"]
    return listed.join(F.broadcast(last), [*KEYS], "left").select(
        "position", "basin", "kind", F.get("_rows", F.lit(0))["period"].alias("period"), value.alias("value"),
        change.alias("change_4"), F.when(change > 1, "accel").when(change < -1, "decel").when(
            change.isNotNull(), "flat").alias("trend"),
        F.reverse(F.slice(F.col("_rows")["value"], 1, trail)).alias("trail"))


def component_mix(current: DataFrame) -> DataFrame:
    """Per basin: gas share of its latest total and a gas, mixed or oil label."""
    parts = basin_parts(current)
    totals = latest_per_series(parts.filter(F.col("part") == "total"), KEYS)
    out = _splits_at(totals.select("basin", "period", F.col("value").alias("total")), parts)
    share = _mix(F.col("total"), F.col("gas"))
    return out.select("basin", "period", "total", "gas", "oil", share.alias("gas_share"),
                      _mix_label(share).alias("mix"))


def two_latest_weeks(current: DataFrame) -> DataFrame:
    """The two latest periods of the US total with ``week`` 1 (latest) and 2."""
    w = Window.partitionBy("series_id").orderBy(F.desc("period"))
    return (current.filter(F.col("series_id") == US_TOTAL).withColumn("week", F.row_number().over(w))
            .filter(F.col("week") <= 2).select("period", "week"))


def top_movers(current: DataFrame, k: int = 3, min_move: float = 1.0) -> DataFrame:
    """Basins with the ``k`` largest falls and rises between the two latest weeks.

    Only basin totals are ranked and each basin counts once; ties go by id.
    The candidate list holds at most one entry per listed basin, so sorting
    it as one array is bounded.
    """
    weeks = two_latest_weeks(current)
    totals = basin_parts(current).filter(F.col("part") == "total")
    both = (totals.join(F.broadcast(weeks), ["period"])
            .groupBy("series_id")
            .agg(F.max(F.when(F.col("week") == 1, F.col("value"))).alias("_later"),
                 F.max(F.when(F.col("week") == 2, F.col("value"))).alias("_earlier"))
            .filter(F.col("_later").isNotNull() & F.col("_earlier").isNotNull())
            .select("series_id", (F.col("_later") - F.col("_earlier")).alias("change")))
    ranked = both.agg(F.sort_array(F.collect_list(F.struct("change", "series_id"))).alias("_asc"),
                      F.sort_array(F.collect_list(F.struct((-F.col("change")).alias("neg"), "series_id"))).alias("_desc"))
    low = F.transform(F.slice("_asc", 1, k), lambda s: F.struct(s["series_id"].alias("series_id"), s["change"].alias("change")))
    high = F.transform(F.slice("_desc", 1, k), lambda s: F.struct(s["series_id"].alias("series_id"), (-s["neg"]).alias("change")))
    picked = ranked.select(F.explode(F.array_distinct(F.concat(low, high))).alias("m")).select("m.series_id", "m.change")
    return (picked.filter(F.abs("change") >= min_move)
            .withColumn("side", F.when(F.col("change") > 0, F.lit("up")).otherwise(F.lit("down"))))


def top_k_share(current: DataFrame, k: int = 6, months: int = 24, min_periods: int = 2) -> DataFrame:
    """The ``k`` leading gas basins' shares of their combined gas count per week.

    The leading list is at most ``k`` slugs and is read once on the driver.
    """
    gas = basin_parts(current).filter(F.col("part") == "gas")
    latest = latest_per_series(gas, KEYS)
    leaders = [r["basin"] for r in latest.orderBy(F.desc("value"), "basin").select("basin").limit(k).collect()]
    if not leaders:
        return current.sparkSession.createDataFrame([], "period date, basin string, gas double, share double")
    chosen = gas.filter(F.col("basin").isin(leaders))
    start = chosen.agg(F.add_months(F.max("period"), -months).alias("start")).first()["start"]
    periods = chosen.filter(F.col("period") >= F.lit(start)).select("period").distinct()
    if periods.count() < min_periods:
        return current.sparkSession.createDataFrame([], "period date, basin string, gas double, share double")
    grid = periods.select("period", F.explode(F.array(*[F.lit(b) for b in leaders])).alias("basin"))
    joined = grid.join(chosen.select("basin", "period", "value"), ["basin", "period"], "left")
    joined = joined.withColumn("gas", F.coalesce("value", F.lit(0.0)))
    total = F.sum("gas").over(Window.partitionBy("period"))
    out = joined.withColumn("share", F.when(total > 0, F.col("gas") / total * 100.0).otherwise(F.lit(0.0)))
    return out.select("period", "basin", "gas", "share")


def basin_share_stack(shares: DataFrame) -> DataFrame:
    """Stacked share bounds of the leading basins, largest total share at the bottom.

    Basins are ordered by descending share summed over all periods (ties by
    name). The list holds at most the leading basins and is read once.
    """
    totals = shares.groupBy("basin").agg(F.sum("share").alias("_total"))
    order = [r["basin"] for r in totals.orderBy(F.desc("_total"), "basin").collect()]
    rank = F.array_position(F.array(*[F.lit(b) for b in order]), F.col("basin")) if order else F.lit(0)
    return stacked_shares(shares.withColumn("ordinal", rank), "basin")


def basin_table(current: DataFrame) -> DataFrame:
    """One row per basin: latest, lagged changes, 52-row stats, breakout and gas mix."""
    parts = basin_parts(current)
    totals = parts.filter(F.col("part") == "total").select("series_id", "basin", "period", "value")
    latest = latest_stats(totals, ("series_id", "basin"), lags=(1, 4, 12, 52)).withColumnRenamed("value", "latest")
    mixed = _splits_at(latest.withColumn("total", F.col("latest")), parts)
    share = _mix(F.col("total"), F.col("gas"))
    return (mixed.select("basin", "period", "latest", "change_1", "change_4", "change_12", "change_52",
                         "mean_52", "min_52", "max_52", "breakout", share.alias("gas_share"),
                         _mix_label(share).alias("mix"))
            .orderBy(F.desc_nulls_last("latest"), "basin"))


RIG_REPORT_SERIES = {"total": US_TOTAL, "gas": "bh_rollup_us_gas", "oil": "bh_rollup_us_oil",
                     "horizontal": "bh_rollup_us_horizontal"}


def rig_report(current: DataFrame) -> DataFrame:
    """Latest US total, gas and oil with changes, horizontal share and a gas signal."""
    rows = current.filter(F.col("series_id").isin(list(RIG_REPORT_SERIES.values())))
    latest = latest_per_series(lag_deltas(rows, KEYS, lags=(1, 4), pct_lags=()), KEYS)

    def pick(name: str, col: str):
        return F.max(F.when(F.col("series_id") == RIG_REPORT_SERIES[name], F.col(col)))

    one = latest.agg(pick("total", "period").alias("period"), pick("total", "value").alias("total"),
                     pick("total", "change_1").alias("total_change_1"), pick("gas", "value").alias("gas"),
                     pick("gas", "change_1").alias("gas_change_1"), pick("gas", "change_4").alias("gas_change_4"),
                     pick("oil", "value").alias("oil"), pick("oil", "change_1").alias("oil_change_1"),
                     pick("horizontal", "value").alias("_h"))
    one = one.filter(F.col("period").isNotNull())
    up = (F.col("gas_change_1") > 0) | (F.col("gas_change_4") > 0)
    down = (F.col("gas_change_1") < 0) | (F.col("gas_change_4") < 0)
    signal = F.when(up, F.lit("bullish")).when(down, F.lit("bearish")).otherwise(F.lit("neutral"))
    return one.select("period", "total", "total_change_1", "gas", "gas_change_1", "gas_change_4", "oil",
                      "oil_change_1",
                      F.when(F.col("total") > 0, F.col("_h") / F.col("total") * 100.0).alias("horizontal_pct"),
                      signal.alias("signal"))


def rig_move_event(current: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Fires when the US total moved by at least ``threshold`` in the latest week."""
    weeks = two_latest_weeks(current)
    total = (current.filter(F.col("series_id") == US_TOTAL).join(F.broadcast(weeks), ["period"])
             .agg(F.max(F.when(F.col("week") == 1, F.col("period"))).alias("period"),
                  F.max(F.when(F.col("week") == 1, F.col("value"))).alias("total"),
                  F.max(F.when(F.col("week") == 2, F.col("value"))).alias("_prev"))
             .filter(F.col("_prev").isNotNull())
             .withColumn("change", F.col("total") - F.col("_prev"))
             .filter(F.abs("change") >= threshold))
    movers = top_movers(current).agg(
        F.sort_array(F.collect_list(F.struct("change", "series_id"))).alias("_m"))
    movers = movers.select(F.transform("_m", lambda s: s["series_id"]).alias("movers"),
                           F.transform("_m", lambda s: F.concat(s["series_id"], F.lit(" "), signed_int(s["change"])))
                           .alias("_lines"))
    out = total.join(F.broadcast(movers), how="left")
    body = F.concat_ws("", F.lit("<b>Rig count move</b> "), F.date_format("period", "yyyy-MM-dd"), F.lit(": US total "),
                       F.format_number("total", 0), F.lit(" ("), signed_int("change"), F.lit(" w/w)"),
                       F.when(F.size("_lines") > 0, F.concat(F.lit("; movers: "), F.array_join("_lines", ", "))))
    return out.select(F.concat(F.lit("rig_reversal_"), F.date_format("period", "yyyy-MM-dd")).alias("dedup_key"),
                      "period", "total", "change", F.coalesce("movers", F.array().cast("array<string>")).alias("movers"),
                      body.alias("html_body"))
