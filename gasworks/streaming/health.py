"""Health state and hourly watchdog over the run log read as a stream."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gasworks.operators.health import HEALTH_STATE_COLUMNS, health_watchdog
from gasworks.streaming.common import latest_by_batch, run_available, ship_by_value, write_batch

HEALTH_STATE_SCHEMA = ("source string, status string, timestamp_utc timestamp, error string, metadata string, "
                       "prev_status string, prev_timestamp_utc timestamp")
_TOP_STATE = ("cur_ts long, cur_run long, cur_status string, cur_error string, cur_metadata string, "
              "prev_ts long, prev_run long, prev_status string")


def _top_two(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a source's two latest records by (timestamp, run id), in any arrival order."""
    held = []
    if state.exists:
        c_ts, c_run, c_status, c_error, c_meta, p_ts, p_run, p_status = state.get
        held.append((c_ts, c_run, c_status, c_error, c_meta))
        if p_ts is not None:
            held.append((p_ts, p_run, p_status, None, None))
    for pdf in batches:
        ts = pdf["timestamp_utc"].astype("int64") // 1000
        held.extend(zip(ts.tolist(), pdf["run_id"].tolist(), pdf["status"].tolist(),
                        pdf["error"].tolist(), pdf["metadata"].tolist()))
    held.sort(key=lambda r: (r[0], r[1]), reverse=True)
    top = []
    for r in held:
        if not top or (r[0], r[1]) != (top[-1][0], top[-1][1]):
            top.append(r)
        if len(top) == 2:
            break
    cur = top[0]
    prev = top[1] if len(top) > 1 else (None, None, None, None, None)
    state.update((cur[0], cur[1], cur[2], cur[3], cur[4], prev[0], prev[1], prev[2]))
    yield pd.DataFrame({
        "source": [key[0]], "status": [cur[2]], "timestamp_utc": [pd.Timestamp(cur[0], unit="us", tz="UTC")],
        "error": [cur[3]], "metadata": [cur[4]], "prev_status": [prev[2]],
        "prev_timestamp_utc": [pd.Timestamp(prev[0], unit="us", tz="UTC") if prev[0] is not None else None]})


def health_stream(records: DataFrame, root: str) -> None:
    """Run the health-state stream: append records to the log, keep top-two state per source.

    Keyed state holds two records per source; a repeated record (same
    timestamp and run id) counts once, also after a restart.
    """
    ship_by_value(__name__)
    run_available(records.writeStream.format("parquet").option("path", f"{root}/log"), f"{root}/_ck_log")
    state = records.groupBy("source").applyInPandasWithState(
        _top_two, HEALTH_STATE_SCHEMA, _TOP_STATE, "update", GroupStateTimeout.NoTimeout)
    run_available(state.writeStream.outputMode("update").foreachBatch(lambda df, b: write_batch(df, f"{root}/state", b)),
                  f"{root}/_ck_state")


def health_stream_result(spark: SparkSession, root: str) -> DataFrame:
    """Final per-source state written by :func:`health_stream`."""
    return latest_by_batch(spark, f"{root}/state", ["source"], HEALTH_STATE_SCHEMA).select(*HEALTH_STATE_COLUMNS)


def health_watchdog_stream(records: DataFrame, root: str) -> None:
    """Keep a durable log of run records, in whatever order they arrive."""
    run_available(records.writeStream.foreachBatch(lambda df, b: write_batch(df, f"{root}/records", b)),
                  f"{root}/_ck_watchdog")


def health_watchdog_result(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Hourly alerts over all logged records; a late record changes the hours that it concerns."""
    return health_watchdog(spark.read.schema(records.schema).parquet(f"{root}/records"))
