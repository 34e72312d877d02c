WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL)
SELECT series_id, region, period, value,
  CASE WHEN dataset = 'eia_lng_exports' THEN CASE WHEN count(value) OVER w12 = 12 THEN avg(value) OVER w12 END
       ELSE CASE WHEN count(value) OVER w4 = 4 THEN avg(value) OVER w4 END END AS ma
FROM cur WINDOW w4 AS (PARTITION BY dataset, series_id, region ORDER BY period ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
  w12 AS (PARTITION BY dataset, series_id, region ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
