WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
x AS (SELECT *, count(value) OVER p AS n, min(value) OVER p AS mn, max(value) OVER p AS mx,
        max(period) OVER (PARTITION BY dataset, series_id, region) AS last
      FROM cur WINDOW p AS (PARTITION BY dataset, series_id, region ORDER BY period ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING))
SELECT series_id, region, period, value, CASE WHEN n >= 4 THEN mn END AS prior_min, CASE WHEN n >= 4 THEN mx END AS prior_max,
  CASE WHEN n >= 4 AND value > mx THEN 'high' WHEN n >= 4 AND value < mn THEN 'low' END AS breakout
FROM x WHERE period = last
