"""Results do not depend on input order or partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gasworks.operators import alerts, eu, quality, seasonal, windows
from gasworks.operators.current import current_rows
from tests.compare import assert_same, spark_result

KEYS = ("dataset", "series_id", "region")


def shuffled(df, seed):
    return df.repartition(7).orderBy(F.rand(seed)).repartition(5)


@pytest.mark.parametrize("operator", [
    lambda g: windows.lag_deltas(current_rows(g, KEYS), KEYS),
    lambda g: seasonal.seasonal_envelope(current_rows(g, KEYS), dt.date(2026, 5, 1), KEYS),
    lambda g: quality.series_kpis(g),
    lambda g: quality.curated_revisions(g),
    lambda g: eu.weighted_fill(current_rows(g.filter(F.col("dataset") == "gie_agsi"))),
], ids=["lag_deltas", "seasonal_envelope", "series_kpis", "curated_revisions", "weighted_fill"])
def test_gas_operators_ignore_input_order(spark, odd, operator):
    gas = spark.read.parquet(f"{odd}/gas_series.parquet")
    assert_same(spark_result(operator(shuffled(gas, 1))), spark_result(operator(gas)))


def test_dedup_ignores_input_order(spark, odd):
    attempts = spark.read.parquet(f"{odd}/alert_attempts.parquet")
    ledger = spark.read.parquet(f"{odd}/alert_ledger.parquet")
    assert_same(spark_result(alerts.dedup_alerts(shuffled(attempts, 2), ledger)),
                spark_result(alerts.dedup_alerts(attempts, ledger)))
