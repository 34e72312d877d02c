"""Operators on small hand-built rows, including odd ones, against worked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from gasworks.operators import alerts, asof, divergence, eu, gates, quality, seasonal, storage, windows
from gasworks.operators.current import current_rows
from gasworks.sources import rigs as rig_sources

D = dt.date


def series(spark, values, start=D(2020, 1, 3), step_days=7, sid="s", region="R"):
    rows = [(sid, region, start + dt.timedelta(days=step_days * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, region string, period date, value double")


def test_current_rows_takes_latest_run_then_largest(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [("s", None, D(2026, 1, 2), 5.0, t1), ("s", None, D(2026, 1, 2), 9.0, t1),
            ("s", None, D(2026, 1, 2), 3.0, t2), ("s", None, D(2026, 1, 2), 4.0, t2),
            ("s", None, D(2026, 1, 2), 4.0, t2)]
    df = spark.createDataFrame(rows, "series_id string, region string, period date, value double, ingested_at timestamp")
    assert [r.value for r in current_rows(df).collect()] == [4.0]


@pytest.mark.parametrize("values,expected", [([5, 6, 7, 8, 9], "high"), ([5, 6, 7, 8, 8], None),
                                             ([5, 6, 7, 9], None), ([9, 8, 7, 6, 5], "low")])
def test_range_breakouts_examples(spark, values, expected):
    out = windows.range_breakouts(series(spark, values)).collect()
    assert len(out) == 1 and out[0].breakout == expected


def test_momentum_short_series_uses_first_row(spark):
    out = windows.momentum(series(spark, [10, 11, 13])).collect()[0]
    assert out.base == 10 and out.momentum == 3 and out.trend == "accel"
    out = windows.momentum(series(spark, [10, 11, 13, 12, 20, 9.5])).collect()[0]
    assert out.base == 11 and out.trend == "decel"


def test_downsample_730_rows_keeps_244(spark):
    out = windows.downsample(series(spark, range(800), step_days=1))
    assert out.count() == 244


def test_moving_average_and_rolling_total(spark):
    df = series(spark, range(1, 30))
    ma = {r.value: r.ma for r in windows.moving_average(df, 4).collect()}
    assert ma[3.0] is None and ma[4.0] == 2.5
    rt = {r.value: (r.total_12, r.change_12) for r in windows.rolling_total(df).collect()}
    assert rt[1.0] == (1.0, None) and rt[23.0][1] is None and rt[24.0] == (sum(range(13, 25)), 144.0)


def test_seasonal_envelope_exact_example(spark):
    rows = [("s", "R", D(2021, 1, 13) + dt.timedelta(days=0), 1.0), ("s", "R", D(2022, 1, 12), 2.0),
            ("s", "R", D(2023, 1, 11), 3.0), ("s", "R", D(2024, 1, 10), 4.0)]
    df = spark.createDataFrame(rows, "series_id string, region string, period date, value double")
    env = seasonal.seasonal_envelope(df, D(2025, 5, 1)).collect()
    assert len(env) == 1 and env[0].iso_week == 2
    assert (env[0].mean, env[0].p25, env[0].p75, env[0].min, env[0].max) == (2.5, 2.0, 4.0, 1.0, 4.0)


def test_year_over_year_leap_day_and_tolerance(spark):
    rows = [("s", "R", D(2023, 3, 1), 10.0), ("s", "R", D(2023, 3, 5), 11.0), ("s", "R", D(2024, 2, 29), 15.0)]
    df = spark.createDataFrame(rows, "series_id string, region string, period date, value double")
    out = {r.period: r for r in asof.year_over_year(df, 10).collect()}
    assert out[D(2024, 2, 29)].ya_period == D(2023, 3, 1) and out[D(2024, 2, 29)].yoy_change == 5.0
    out = {r.period: r for r in asof.year_over_year(df, 0).collect()}
    assert out[D(2024, 2, 29)].ya_period is None


def test_year_over_year_tie_goes_to_earlier(spark):
    rows = [("s", "R", D(2023, 1, 8), 1.0), ("s", "R", D(2023, 1, 12), 2.0), ("s", "R", D(2024, 1, 10), 3.0)]
    df = spark.createDataFrame(rows, "series_id string, region string, period date, value double")
    out = {r.period: r for r in asof.year_over_year(df, None).collect()}
    assert out[D(2024, 1, 10)].ya_period == D(2023, 1, 8)


def test_nearest_observation_brute_force(spark):
    df = series(spark, [1, 2, 3, 4, 5], start=D(2020, 1, 1), step_days=10)
    probes = [D(2019, 1, 1), D(2020, 1, 6), D(2020, 1, 15), D(2020, 3, 1)]
    out = {r.probe: (r.period, r.distance_days) for r in asof.nearest_observation(df, probes).collect()}
    obs = [D(2020, 1, 1) + dt.timedelta(days=10 * i) for i in range(5)]
    for p in probes:
        best = min(obs, key=lambda o: (abs((o - p).days), o))
        assert out[p] == (best, abs((best - p).days))


def _gie(spark, rows):
    return spark.createDataFrame(rows, "series_id string, region string, period date, value double")


def test_weighted_fill_example(spark):
    day1, day2 = D(2026, 1, 1), D(2026, 1, 2)
    rows = [("gie_storage_de_gas_in_storage", "DE", day1, 200.0), ("gie_storage_fr_gas_in_storage", "FR", day1, 100.0),
            ("gie_storage_de_full_pct", "DE", day1, 50.0), ("gie_storage_fr_full_pct", "FR", day1, 80.0),
            ("gie_storage_de_full_pct", "DE", day2, 50.0), ("gie_storage_eu_full_pct", "EU", day2, 99.0)]
    out = {r.period: (r.fill, r.countries) for r in eu.weighted_fill(_gie(spark, rows)).collect()}
    assert out[day1] == (60.0, 2) and out[day2] == (50.0, 1)


def test_lowest_highest_ties_follow_list_order(spark):
    day = D(2026, 1, 1)
    rows = [(f"gie_storage_{c.lower()}_full_pct", c, day, v) for c, v in (("DE", 10.0), ("FR", 10.0), ("IT", 30.0), ("NL", 30.0))]
    out = eu.lowest_highest(_gie(spark, rows)).collect()[0]
    assert (out.lowest, out.highest) == ("DE", "NL")


@pytest.mark.parametrize("us,eu_,label", [(4.0, -6.0, "Bullish for US LNG exports"), (3.0, -6.0, "Neutral transatlantic balance"),
                                          (-4.0, -6.0, "Global gas stress"), (None, -6.0, "Neutral transatlantic balance")])
def test_classify_regime_examples(spark, us, eu_, label):
    df = spark.createDataFrame([(D(2026, 1, 1), us, eu_)], "period date, us_signal double, eu_signal double")
    assert divergence.classify_regime(df).collect()[0].label == label


def test_days_of_cover_example(spark):
    storage_rows = spark.createDataFrame([("storage", "Lower 48", D(2025, 4, 4), 2000.0)],
                                         "series_id string, region string, period date, value double")
    supply_rows = spark.createDataFrame(
        [("supply_vc0", "US48", D(2024, 4, 1), 2_400_000.0, dt.datetime(2025, 1, 1))],
        "series_id string, region string, period date, value double, ingested_at timestamp")
    out = storage.days_of_cover(storage_rows, supply_rows).collect()[0]
    assert (out.daily_use, out.cover_days, out.basis) == (80.0, 25.0, "prior-year")


def test_cover_envelope_upper_median(spark):
    days = [D(2021, 1, 13), D(2022, 1, 12), D(2023, 1, 11), D(2024, 1, 10)]
    df = spark.createDataFrame([(d, float(v)) for d, v in zip(days, [4, 1, 3, 2])], "period date, cover_days double")
    env = storage.cover_envelope(df, D(2026, 1, 1)).collect()
    assert len(env) == 1 and (env[0].iso_week, env[0]["count"], env[0].median) == (2, 4, 3.0)


def test_source_freshness_example(spark):
    rows = [("eia_supply", D(2026, 1, 1))]
    gas = spark.createDataFrame(rows, "dataset string, period date")
    for when, status in ((dt.datetime(2026, 5, 14), "fresh"), (dt.datetime(2026, 5, 15), "stale"),
                         (dt.datetime(2026, 6, 14), "critical")):
        out = quality.source_freshness(gas, when).collect()[0]
        assert out.next_due == D(2026, 4, 30) and out.status == status


def test_dedup_example_sends_on_days_0_and_7(spark):
    base = dt.datetime(2026, 1, 1)
    rows = [(i, "k", base + dt.timedelta(days=d), True) for i, d in enumerate([0, 4, 7, 13])]
    attempts = spark.createDataFrame(rows, "attempt_id bigint, dedup_key string, attempted_at timestamp, send_ok boolean")
    ledger = spark.createDataFrame([], "dedup_key string, sent_at timestamp")
    out = {r.attempt_id: r.decision for r in alerts.dedup_alerts(attempts, ledger).collect()}
    assert out == {0: "sent", 1: "suppressed", 2: "sent", 3: "suppressed"}


def test_dedup_failed_attempt_does_not_reset_clock(spark):
    base = dt.datetime(2026, 1, 1)
    rows = [(1, "k", base, False), (2, "k", base + dt.timedelta(days=1), True), (3, "k", base + dt.timedelta(days=2), True)]
    attempts = spark.createDataFrame(rows, "attempt_id bigint, dedup_key string, attempted_at timestamp, send_ok boolean")
    ledger = spark.createDataFrame([("k", base - dt.timedelta(days=10))], "dedup_key string, sent_at timestamp")
    out = {r.attempt_id: r.decision for r in alerts.dedup_alerts(attempts, ledger).collect()}
    assert out == {1: "failed", 2: "sent", 3: "suppressed"}


def test_content_gate_sequences(spark):
    a, b = b"A" * 1500, b"B" * 1500
    rows = [(1, "s", dt.datetime(2026, 1, 1), a), (2, "s", dt.datetime(2026, 1, 2), b), (3, "s", dt.datetime(2026, 1, 3), a),
            (4, "s", dt.datetime(2026, 1, 4), a), (5, "s", dt.datetime(2026, 1, 5), b"tiny"),
            (6, "s", dt.datetime(2026, 1, 6), a)]
    df = spark.createDataFrame(rows, "download_id bigint, source string, fetched_at timestamp, content binary")
    out = {r.download_id: r.decision for r in gates.content_gate(df).collect()}
    assert out == {1: "accepted", 2: "accepted", 3: "accepted", 4: "skipped", 5: "rejected", 6: "skipped"}


@pytest.mark.parametrize("text,expected", [("12", 12.0), ("12.0", 12.0), ("3.7", 3.0), ("-3.7", -3.0), ("", 0.0),
                                           ("n/a", 0.0), (None, 0.0)])
def test_rig_count_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "rig_count string")
    assert df.select(rig_sources.rig_count().alias("c")).collect()[0].c == expected


@pytest.mark.parametrize("text,expected", [("2024-04-05 00:00:00", D(2024, 4, 5)), ("5-4-2024", D(2024, 4, 5)),
                                           ("05-04-2024", D(2024, 4, 5)), ("invalid_date", None), (None, None),
                                           ("31-2-2024", None)])
def test_publish_date_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "publish_date string")
    assert df.select(rig_sources.publish_day().alias("d")).collect()[0].d == expected


def _replay(runs):
    rules = {"eia_supply": lambda st, r: True, "eia_storage": lambda st, r: st[1] >= 500,
             "eia_lng": lambda st, r: st[1] >= 300, "gie_agsi": lambda st, r: abs(r[3] - st[1]) <= 10}
    out, stored = {}, {}
    for r in sorted(runs, key=lambda r: (r[1], r[2], r[0])):
        run_id, feed, _, rows, period = r[0], r[1], r[2], r[3], r[4]
        st = stored.get(feed)
        skip = st is not None and st[0] == period and rules.get(feed, lambda s, x: False)(st, r)
        out[run_id] = "skip" if skip else "load"
        if not skip:
            stored[feed] = (period, rows)
    return out


def test_refresh_gate_matches_a_plain_replay(spark):
    import random
    rnd = random.Random(5)
    rows = []
    for feed in ("eia_supply", "eia_storage", "eia_lng", "gie_agsi", "other"):
        period = 1
        for i in range(60):
            if rnd.random() < 0.3:
                period += 1
            count = rnd.choice([250, 299, 300, 450, 499, 500, 600, 1000, 1005, 1011, 1020])
            rows.append((len(rows) + 1, feed, i, count, None if period == 3 else f"2026-{period:02d}"))
    df = spark.createDataFrame([(r[0], r[1], dt.datetime(2026, 1, 1) + dt.timedelta(hours=r[2]), r[3], r[4]) for r in rows],
                               "run_id bigint, feed string, fetched_at timestamp, row_count bigint, latest_period string")
    got = {r.run_id: r.decision for r in gates.refresh_gate(df).collect()}
    assert got == _replay([(r[0], r[1], r[2], r[3], r[4]) for r in rows])
    assert set(got.values()) == {"load", "skip"}


@pytest.mark.parametrize("text,expected", [("12", 12.0), (" 7.5 ", 7.5), ("-3", -3.0), ("1e3", 1000.0), (".5", 0.5),
                                           ("5d", None), ("NaN", None), ("Infinity", None), ("1e999", None),
                                           ("NA", None), ("-", None), ("", None), (None, None)])
def test_finite_number(spark, text, expected):
    from gasworks.functions.text import finite_number
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(finite_number("v").alias("x")).collect()[0].x == expected


def test_nearest_rows_with_a_probe_table(spark):
    obs_days = [D(2024, 1, 1), D(2024, 1, 11), D(2024, 1, 21)]
    data = spark.createDataFrame([("s", "R", d, float(i)) for i, d in enumerate(obs_days)],
                                 "series_id string, region string, period date, value double")
    probe_rows = [("s", "R", D(2024, 1, 6), "tie", D(2024, 12, 31)), ("s", "R", D(2024, 1, 20), "late", D(2024, 1, 15)),
                  ("s", "R", D(2023, 1, 1), "early", D(2024, 12, 31)), ("t", "R", D(2024, 1, 6), "other", D(2024, 12, 31))]
    probes = spark.createDataFrame(probe_rows, "series_id string, region string, at date, tag string, until date")
    out = {r.tag: (r.match_period, r.distance_days) for r in
           asof.nearest_rows(data, probes, ("series_id", "region"), "at", before_col="until").collect()}
    assert out["tie"] == (D(2024, 1, 1), 5)
    assert out["late"] == (D(2024, 1, 11), 9)
    assert out["early"] == (D(2024, 1, 1), 365)
    assert out["other"] == (None, None)
