"""Outages, featured basins and rig subtotals on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from gasworks.operators.health import outages
from gasworks.operators.rigs import featured_basins
from gasworks.sources.rigs import rig_breakdown


def test_outages_end_with_any_other_status_and_may_span_days(spark):
    start = dt.datetime(2026, 1, 1)
    runs = [("a", 1, "failed", "first"), ("a", 2, "failed", "second"), ("a", 3.5, "skipped", None), ("a", 4, "failed", None),
            ("a", 30, "failed", "x"), ("a", 80, "failed", "x"), ("a", 81, "ok", None), ("a", 82, "ok", None),
            ("a", 99, "failed", "on"), ("b", 2, "ok", None), ("b", 2, "failed", "tie")]
    log = spark.createDataFrame([(i, source, status, start + dt.timedelta(hours=hours), error, None)
                                 for i, (source, hours, status, error) in enumerate(runs)],
                                "run_id long, source string, status string, timestamp_utc timestamp, error string, metadata string")
    found = {r.first_run_id: (r.source, r.failed_runs, r.hours, r.first_error) for r in outages(log.orderBy("error")).collect()}
    assert found == {0: ("a", 2, 2.5, "first"), 3: ("a", 3, 77.0, None), 8: ("a", 1, None, "on"), 10: ("b", 1, None, "tie")}
    assert outages(log.limit(0)).count() == 0


def test_featured_basins_keep_their_places(spark):
    rows = [("bh_rollup_basin_permian", dt.date(2026, 1, 1 + i), float(i * i)) for i in range(20)]
    rows += [("bh_rollup_basin_bakken", dt.date(2026, 1, 1 + i), 5.0 - i) for i in range(3)]
    rows += [("bh_rollup_basin_marcellus_gas", dt.date(2026, 1, 1), 1.0)]
    found = featured_basins(spark.createDataFrame(rows, "series_id string, period date, value double")).orderBy("position").collect()
    assert [r.basin for r in found] == ["Marcellus", "Haynesville", "Permian", "Eagle Ford", "DJ-Niobrara", "Bakken"]
    assert (found[0].value, found[0].trend, found[0].trail) == (None, None, None)
    assert (found[2].value, found[2].change_4, found[2].trend) == (361.0, 361.0 - 225.0, "accel")
    assert found[2].trail == [float(i * i) for i in range(8, 20)]
    assert (found[5].change_4, found[5].trend, found[5].trail) == (-2.0, "decel", [5.0, 4.0, 3.0])


def test_rig_subtotals_add_up_and_null_cells_are_groups(spark):
    now, ago = dt.date(2026, 1, 2), dt.date(2025, 1, 3)
    kept = spark.createDataFrame([
        (now, "US", "Permian", None, "Horizontal", 3.0), (now, "US", "Permian", None, "Horizontal", 3.0),
        (now, "US", "Permian", "TX", "Vertical", 1.0), (now, "US", None, "TX", "Vertical", 2.0), (ago, "US", "Permian", None, None, 4.0)],
        "period date, country string, basin string, state_province string, trajectory string, count double")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in rig_breakdown(kept).collect()}
    assert found[now, 1, "US", None, None, None] == (9, 4, 5)
    assert found[now, 2, "US", "Permian", None, None] == (7, 4, 3)
    assert found[now, 2, "US", None, None, None] == (2, 0, 2)
    assert found[now, 3, "US", "Permian", None, None] == (6, 4, 2)
    assert found[now, 4, "US", "Permian", None, "Horizontal"] == (6, 0, 6)
    assert found[ago, 4, "US", "Permian", None, None] == (4, None, None)
    assert {level: sum(v[0] for k, v in found.items() if k[:2] == (now, level)) for level in range(1, 5)} == dict.fromkeys(range(1, 5), 9)
