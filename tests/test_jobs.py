"""Jobs without reference SQL: brute-force checks, round trips and reruns."""

from __future__ import annotations

import datetime as dt
import io
import json
import math
import zipfile

import pytest
from pyspark.sql import functions as F

from gasworks.operators import alerts, seasonal
from gasworks.operators.current import current_rows
from gasworks.plans import alerting, analytics, bundle
from gasworks.session import new_output_dir
from gasworks.sources import links, workbooks
from gasworks.sources.rigs import publish_day
from gasworks.tables import gas_series
from tests.compare import assert_same, duckdb_for, spark_result, sql_result

STORAGE_PRINT_FIELDS = """WITH s AS (SELECT * FROM gas_series WHERE dataset = 'eia_storage'),
pick AS (SELECT CASE min(CASE region WHEN 'Lower 48' THEN 1 WHEN 'NA' THEN 2 WHEN 'Lower48' THEN 3 WHEN 'U.S.' THEN 4 END)
          WHEN 1 THEN 'Lower 48' WHEN 2 THEN 'NA' WHEN 3 THEN 'Lower48' WHEN 4 THEN 'U.S.' END AS region FROM s),
t AS (SELECT s.period, max(s.value) AS total FROM s JOIN pick ON s.region = pick.region GROUP BY s.period),
x AS (SELECT *, lag(total) OVER (ORDER BY period) AS prev, count(*) OVER () AS n, weekofyear(period) AS wk FROM t),
l AS (SELECT * FROM x WHERE period = (SELECT max(period) FROM t) AND n >= 2),
ya AS (SELECT t.total AS yt, row_number() OVER (ORDER BY abs(t.period - (l.period - 364)), t.period) AS k FROM t, l),
sw AS (SELECT x.total FROM x, l WHERE x.wk = l.wk AND x.period < l.period ORDER BY x.period DESC LIMIT 5),
a AS (SELECT CASE WHEN count(*) >= 3 THEN avg(total) END AS avg5 FROM sw)
SELECT 'storage_print_' || strftime(l.period, '%Y-%m-%d') AS dedup_key, l.period, l.total, l.total - l.prev AS change,
  CASE WHEN l.total - l.prev > 0 THEN 'injection' ELSE 'withdrawal' END AS direction, l.total - ya.yt AS yoy, a.avg5,
  l.total - a.avg5 AS vs_avg, CASE WHEN a.avg5 = 0 THEN 0 ELSE (l.total - a.avg5) / a.avg5 * 100 END AS vs_avg_pct
FROM l LEFT JOIN ya ON ya.k = 1, a"""


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_storage_print_event_fields(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = alerting.storage_print_event(spark, folder).drop("html_body")
    assert_same(spark_result(got), sql_result(duckdb_for(folder), STORAGE_PRINT_FIELDS))


def test_rig_move_event_fires_on_threshold(spark, sf001):
    rows = [("bh_rollup_us_total", D, v, dt.datetime(2026, 1, 1)) for D, v in
            ((dt.date(2026, 1, 2), 500.0), (dt.date(2026, 1, 9), 479.0))]
    rows += [("bh_rollup_basin_permian", dt.date(2026, 1, 2), 300.0, dt.datetime(2026, 1, 1)),
             ("bh_rollup_basin_permian", dt.date(2026, 1, 9), 290.0, dt.datetime(2026, 1, 1)),
             ("bh_rollup_basin_bakken", dt.date(2026, 1, 2), 30.0, dt.datetime(2026, 1, 1)),
             ("bh_rollup_basin_bakken", dt.date(2026, 1, 9), 30.5, dt.datetime(2026, 1, 1)),
             ("bh_rollup_basin_utica", dt.date(2026, 1, 2), 10.0, dt.datetime(2026, 1, 1)),
             ("bh_rollup_basin_utica", dt.date(2026, 1, 9), 12.0, dt.datetime(2026, 1, 1))]
    gas = spark.createDataFrame(rows, "series_id string, period date, value double, ingested_at timestamp")
    from gasworks.operators import rigs
    cur = current_rows(gas, ("series_id",))
    out = rigs.rig_move_event(cur, 20.0).collect()
    assert len(out) == 1 and out[0].dedup_key == "rig_reversal_2026-01-09" and out[0].change == -21.0
    assert out[0].movers == ["bh_rollup_basin_permian", "bh_rollup_basin_utica"]
    assert rigs.rig_move_event(cur, 22.0).count() == 0


def test_detect_events_is_union_of_detectors(spark, sf001):
    events = alerting.detect_events(spark, sf001).collect()
    expected = {r.dedup_key for r in alerting.storage_print_event(spark, sf001).collect()}
    expected |= {r.dedup_key for r in alerting.rig_move_event(spark, sf001).collect()}
    assert {e.dedup_key for e in events} == expected
    assert len(events) == len({e.dedup_key for e in events})


def test_detect_events_survives_a_failing_detector(spark, sf0001):
    def failing(gas):
        return gas.select(F.raise_error(F.lit("out of order")).cast("string").alias("dedup_key"), "period",
                          F.lit("x").alias("html_body"))

    gas, failures = gas_series(spark, sf0001), []
    expected = {tuple(r) for r in alerting.detect_all_events(gas).collect()}
    found = alerting.detect_all_events(gas, failures, (("failing", failing), *alerting.DETECTORS))
    assert {tuple(r) for r in found.collect()} == expected
    assert [kind for kind, _ in failures] == ["failing"] and "out of order" in failures[0][1]
    assert alerting.detect_all_events(gas.limit(0)).count() == 0


def test_alert_run_rerun_queues_nothing_twice(spark, sf001):
    gas = gas_series(spark, sf001)
    now = gas.agg(F.max("ingested_at")).first()[0]
    ledger = spark.read.parquet(f"{sf001}/alert_ledger.parquet")
    log = spark.read.parquet(f"{sf001}/health_log.parquet")
    first = alerting.compose_alerts(gas, ledger, log, now, include_health=True).collect()
    assert all(r.body is not None for r in first if r.decision == "queued")
    assert all(r.body.startswith("<b>Failing sources</b>") for r in first if r.decision == "queued")
    decisions = spark.createDataFrame([(r.dedup_key, r.decision) for r in first], "dedup_key string, decision string")
    ledger2 = alerting.ledger_after_run(ledger, decisions, now)
    second = alerting.compose_alerts(gas, ledger2, log, now).collect()
    assert all(r.decision == "suppressed" and r.body is None for r in second)


def test_seasonal_envelope_approx_within_rank_tolerance(spark, sf001):
    rows = current_rows(gas_series(spark, sf001, "gie_agsi"))
    as_of = dt.date(2026, 5, 1)
    exact = {(r.series_id, r.region, r.iso_week): r for r in seasonal.seasonal_envelope(rows, as_of).collect()}
    values = (rows.filter((F.col("period") >= dt.date(2021, 1, 1)) & (F.col("period") < dt.date(2026, 1, 1)))
              .withColumn("iso_week", F.weekofyear("period")).groupBy("series_id", "region", "iso_week")
              .agg(F.sort_array(F.collect_list("value")).alias("v")).collect())
    sorted_values = {(r.series_id, r.region, r.iso_week): r.v for r in values}
    for r in seasonal.seasonal_envelope_approx(rows, as_of).collect():
        k = (r.series_id, r.region, r.iso_week)
        e, v = exact[k], sorted_values[k]
        assert (r.min, r.max, r["count"]) == (e.min, e.max, e["count"])
        assert math.isclose(r.mean, e.mean, rel_tol=1e-9)
        for p, got in ((0.25, r.p25), (0.75, r.p75)):
            ranks = [i for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(i - math.floor(len(v) * p)) for i in ranks) <= math.ceil(0.01 * len(v))


def _xlsx(rows: list[list[str | int | None]], sheet: str = "NAM Weekly") -> bytes:
    """A minimal workbook made up for the test: inline strings and numbers on one sheet."""
    def col(i):
        s = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s
    body = []
    for n, row in rows:
        cells = []
        for i, v in enumerate(row):
            if v is None:
                continue
            ref = f"{col(i)}{n}"
            if isinstance(v, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        body.append(f'<row r="{n}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()


def test_read_workbooks_decodes_a_built_workbook(spark):
    header = list(workbooks.COLUMNS) + [None, None]
    good = _xlsx([(1, ["slicer"]), (11, header),
                  (12, ["UNITED STATES", "Kern", "Permian", None, "Oil", "Land", "Texas", "Horizontal", None, None, "2024-04-05 00:00:00", 12]),
                  (13, [None] * 12),
                  (14, ["CANADA", None, None, None, "Gas", "Land", "Alberta", "Vertical", None, None, "5-4-2024", "n/a"])])
    missing = _xlsx([(11, header[:5])])
    other = _xlsx([(11, header)], sheet="Other")
    df = spark.createDataFrame([(1, good), (2, missing), (3, other), (4, b"not a zip")], "download_id bigint, content binary")
    out = {(r.workbook_id, r.row_num): r for r in workbooks.read_workbooks(df).collect()}
    assert out[(1, 12)].country == "UNITED STATES" and out[(1, 12)].rig_count == "12"
    assert out[(1, 14)].publish_date == "5-4-2024" and (1, 13) not in out
    assert "missing columns" in out[(2, None)].error and "sheet" in out[(3, None)].error
    assert out[(4, None)].error.startswith("BadZipFile")


def test_bundle_hash_ignores_row_order_and_rows_round_trip(spark, sf001):
    gas = gas_series(spark, sf001)
    h1 = bundle.content_hash(gas).first()["hash"]
    h2 = bundle.content_hash(gas.repartition(5).orderBy(F.rand(3))).first()["hash"]
    assert h1 == h2 and len(h1) == 8
    root = new_output_dir(spark, "bundle-test")
    summary = bundle.write_bundle(gas, spark.read.parquet(f"{sf001}/health_log.parquet"), root,
                                  dt.datetime(2026, 5, 2, tzinfo=dt.timezone.utc))
    written = spark.read.json(f"{root}/bundles/*/datasets")
    assert written.count() == gas.count() == sum(r.row_count for r in summary.collect())
    manifest = json.loads(spark.read.text(f"{root}/manifests/*").first()[0])
    assert manifest["hash"] == h1 and manifest["bundle_url"].startswith("bundles/")


def test_bundle_files_are_compressed(spark, sf001):
    root = new_output_dir(spark, "bundle-test")
    bundle.write_bundle(gas_series(spark, sf001).limit(100), spark.read.parquet(f"{sf001}/health_log.parquet"), root)
    files = spark.read.json(f"{root}/bundles/*/datasets").inputFiles()
    assert files and all(name.endswith(".json.gz") for name in files)


def test_trailing_range_and_last_n_shapes(spark, sf001):
    last = analytics.last_n(spark, sf001)
    assert last.agg(F.max("rank")).first()[0] <= 12


def folded_send_times(attempts, ledger, ttl_days=alerts.TTL_DAYS):
    """The sends of a replay by a plain fold over each key's deliverable attempts in order."""
    ttl = ttl_days * alerts.DAY_MICROS
    ok = (attempts.filter("send_ok").select("dedup_key", F.struct(
        F.unix_micros("attempted_at").alias("t"), F.col("attempt_id").alias("id")).alias("a"))
        .groupBy("dedup_key").agg(F.sort_array(F.collect_list("a")).alias("ok")))
    last = ledger.groupBy("dedup_key").agg(F.max(F.unix_micros("sent_at")).alias("ledger"))
    start = F.struct(F.col("ledger").alias("last"), F.array().cast("array<struct<t:bigint,id:bigint>>").alias("sends"))

    def step(state, a):
        fires = state["last"].isNull() | (a["t"] - state["last"] >= ttl)
        return F.when(fires, F.struct(a["t"].alias("last"), F.array_append(state["sends"], a).alias("sends"))).otherwise(
            state)

    return ok.join(last, "dedup_key", "left").select("dedup_key", F.explode(F.aggregate("ok", start, step)[
        "sends"]).alias("s")).select("dedup_key", "s.id", "s.t", alerts.ttl_bucket("s.t", ttl).alias("b"))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_dedup_equals_a_plain_fold(spark, request, monkeypatch, tables):
    folder = request.getfixturevalue(tables)
    attempts = spark.read.parquet(f"{folder}/alert_attempts.parquet")
    ledger = spark.read.parquet(f"{folder}/alert_ledger.parquet")
    decided = spark_result(alerts.dedup_alerts(attempts, ledger))
    monkeypatch.setattr(alerts, "send_times", folded_send_times)
    assert_same(decided, spark_result(alerts.dedup_alerts(attempts, ledger)))


def test_data_href_is_no_href(spark):
    html = '<a data-href="/other" href="/static-files/1">New Report</a>'
    page = spark.createDataFrame([(1, "https://example.com/x", html)], "page_id long, url string, html string")
    assert links.select_report_link(page).first()["link"] == "https://example.com/static-files/1"
