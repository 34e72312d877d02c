WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
t AS (SELECT *, make_date(CAST(year(period) - 1 AS BIGINT), CAST(month(period) AS BIGINT), 1) + CAST(day(period) - 1 AS INTEGER) AS target,
        CASE dataset WHEN 'eia_storage' THEN 10 WHEN 'eia_lng_exports' THEN 40 ELSE 7 END AS tol FROM cur),
m AS (SELECT t.dataset, t.series_id, t.region, t.period, c.period AS cp, c.value AS cv,
        row_number() OVER (PARTITION BY t.dataset, t.series_id, t.region, t.period ORDER BY abs(c.period - t.target), c.period) AS rn
      FROM t JOIN cur c ON c.dataset = t.dataset AND c.series_id = t.series_id AND c.region IS NOT DISTINCT FROM t.region
        AND c.period < t.period AND abs(c.period - t.target) < t.tol)
SELECT t.series_id, t.region, t.period, t.value, m.cp AS ya_period, m.cv AS ya_value, t.value - m.cv AS yoy_change,
  CASE WHEN m.cv <> 0 THEN (t.value - m.cv) / m.cv * 100 END AS yoy_pct
FROM t LEFT JOIN m ON m.rn = 1 AND m.dataset = t.dataset AND m.series_id = t.series_id
  AND m.region IS NOT DISTINCT FROM t.region AND m.period = t.period
