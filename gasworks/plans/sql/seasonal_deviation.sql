WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL), ref AS (SELECT CAST(timezone('UTC', max(ingested_at)) AS DATE) AS d FROM gas_series),
env AS (SELECT dataset, series_id, region, weekofyear(period) AS wk, avg(value) AS mean FROM cur, ref WHERE year(period) BETWEEN year(d) - 5 AND year(d) - 1 GROUP BY ALL)
SELECT c.series_id, c.region, c.period, c.value, e.mean, c.value - e.mean AS deviation,
  CASE WHEN e.mean <> 0 THEN (c.value - e.mean) / e.mean * 100 END AS deviation_pct
FROM cur c LEFT JOIN env e ON c.dataset = e.dataset AND c.series_id = e.series_id
  AND c.region IS NOT DISTINCT FROM e.region AND weekofyear(c.period) = e.wk
