WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, region, period) AS mi FROM gas_series WHERE dataset = 'gie_agsi'),
cur AS (SELECT series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
x AS (SELECT *, max(period) OVER (PARTITION BY series_id, region) AS last FROM cur WHERE ends_with(series_id, '_full_pct'))
SELECT series_id, region, period, value AS fill, CASE WHEN value < 30 THEN 'low' WHEN value < 60 THEN 'mid' ELSE 'high' END AS level
FROM x WHERE period = last
