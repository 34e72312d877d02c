WITH per_run AS (SELECT dataset, series_id, region, period, ingested_at, max(value) AS value FROM gas_series GROUP BY ALL),
d AS (SELECT *, lag(value) OVER (PARTITION BY dataset, series_id, region, period ORDER BY ingested_at) AS prev FROM per_run),
x AS (SELECT *, CASE WHEN prev IS NOT NULL AND prev <> value THEN abs(value - prev) END AS delta FROM d)
SELECT dataset, ingested_at, count(*) AS observations, count(delta) AS revised, avg(delta) AS mean_abs_revision,
  max(delta) AS max_abs_revision FROM x GROUP BY dataset, ingested_at
