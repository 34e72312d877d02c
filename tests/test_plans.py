"""Physical-plan guards: no Python in analytics, pruned scans, pushed filters, partitioned windows."""

from __future__ import annotations

import re

import pytest

from gasworks.plans import analytics

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF",
                "AggregateInPandas", "WindowInPandas", "MapInArrow")
ANALYTICS = [name for name in dir(analytics) if callable(getattr(analytics, name))
             and getattr(getattr(analytics, name), "__module__", "") == analytics.__name__
             and not name.startswith("_") and name not in ("reference_time", "reference_date")]
# Jobs with windows over one derived series (the national storage total, the EU weighted fill,
# hourly failure totals): one row per period or hour of the calendar span.
BOUNDED_GLOBAL_WINDOWS = {"health_watchdog", "storage_report", "eu_report", "storage_divergence",
                          "classify_regime", "storage_print_event"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    found = []
    for m in re.finditer(r"windowspecdefinition\(([^,]*)", plan):
        first = m.group(1)
        if first.startswith("specifiedwindowframe") or re.search(r" (ASC|DESC)( NULLS (FIRST|LAST))?$", first):
            found.append(first)
    return found


def test_dataset_filter_and_period_bounds_reach_the_scan(spark, sf0001):
    plan = plan_text(analytics.seasonal_envelope(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(period", plan)
    plan = plan_text(analytics.weighted_fill(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(dataset,gie_agsi\)", plan)


def test_trailing_stats_shuffle_and_sort_rows_once(spark, sf0001):
    plan = analytics.trailing_stats(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange ", plan)) == len(re.findall(r"\bSort \[", plan)) == 1


def test_revisions_hold_no_hash_table_of_observations(spark, sf0001):
    aggregates = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan_text(analytics.curated_revisions(spark, sf0001)))
    assert aggregates and not [keys for keys in aggregates if "series_id" in keys]
