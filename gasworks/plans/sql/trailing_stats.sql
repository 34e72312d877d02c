WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL)
SELECT series_id, region, period, value, min(value) OVER w AS min_52, max(value) OVER w AS max_52, avg(value) OVER w AS mean_52
FROM cur WINDOW w AS (PARTITION BY dataset, series_id, region ORDER BY period ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
