WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL)
SELECT series_id, region, period, value,
  sum(value) OVER (PARTITION BY dataset, series_id, region ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS total_12,
  CASE WHEN row_number() OVER (PARTITION BY dataset, series_id, region ORDER BY period) >= 24 THEN
    sum(value) OVER (PARTITION BY dataset, series_id, region ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
    - sum(value) OVER (PARTITION BY dataset, series_id, region ORDER BY period ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) END AS change_12
FROM cur
