"""Access to the input tables by name, with the types the jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_SHEET_TEXT = ("country", "county", "basin", "gom", "drill_for", "location", "state_province", "trajectory", "year",
               "month", "publish_date", "rig_count")

# Column types of the input tables; columns are matched by name.
SCHEMAS = {
    "gas_series": ("dataset string, source string, series_id string, series_name string, period date, value double, "
                   "unit string, region string, ingested_at timestamp"),
    "api_responses": ("response_id bigint, run_id bigint, feed string, request_key string, page int, "
                      "fetched_at timestamp, file_name string, http_status int, body string"),
    "rig_sheet_rows": "workbook_id bigint, row_num int, " + ", ".join(f"{c} string" for c in _SHEET_TEXT),
    "rig_downloads": "download_id bigint, source string, fetched_at timestamp, url string, content binary",
    "landing_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "health_log": "run_id bigint, source string, status string, timestamp_utc timestamp, error string, metadata string",
    "alert_attempts": ("attempt_id bigint, dedup_key string, attempted_at timestamp, html_body string, "
                       "send_ok boolean"),
    "alert_ledger": "dedup_key string, sent_at timestamp",
}
TABLES = tuple(SCHEMAS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``{folder}/{name}.parquet`` with its explicit schema.

    Column pruning and filter pushdown come from Catalyst, so callers select
    and filter on the returned frame instead of reading everything.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def gas_series(spark: SparkSession, folder: str, dataset: str | None = None) -> DataFrame:
    """The curated long table, optionally one dataset (pushed to the scan)."""
    df = read_table(spark, folder, "gas_series")
    if dataset is not None:
        df = df.filter(df["dataset"] == dataset)
    return df
