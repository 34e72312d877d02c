WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
x AS (SELECT *, coalesce(lag(value, 4) OVER w, first_value(value) OVER w) AS base, max(period) OVER (PARTITION BY dataset, series_id, region) AS last
      FROM cur WINDOW w AS (PARTITION BY dataset, series_id, region ORDER BY period))
SELECT series_id, region, period, value, base, value - base AS momentum,
  CASE WHEN value - base > 1 THEN 'accel' WHEN value - base < -1 THEN 'decel' ELSE 'flat' END AS trend
FROM x WHERE period = last
