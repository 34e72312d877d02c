WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
x AS (SELECT *, value - lag(value, 1) OVER w AS change_1, value - lag(value, 52) OVER w AS change_52,
        min(value) OVER w52 AS min_52, max(value) OVER w52 AS max_52, avg(value) OVER w52 AS mean_52,
        count(value) OVER p AS n, min(value) OVER p AS pmn, max(value) OVER p AS pmx,
        coalesce(lag(value, 4) OVER w, first_value(value) OVER w) AS base, max(period) OVER (PARTITION BY dataset, series_id, region) AS last
      FROM cur WINDOW w AS (PARTITION BY dataset, series_id, region ORDER BY period),
        w52 AS (PARTITION BY dataset, series_id, region ORDER BY period ROWS BETWEEN 51 PRECEDING AND CURRENT ROW),
        p AS (PARTITION BY dataset, series_id, region ORDER BY period ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING))
SELECT dataset, series_id, region, period, value, change_1, change_52, min_52, max_52, mean_52,
  CASE WHEN n >= 4 AND value > pmx THEN 'high' WHEN n >= 4 AND value < pmn THEN 'low' END AS breakout,
  value - base AS momentum, CASE WHEN value - base > 1 THEN 'accel' WHEN value - base < -1 THEN 'decel' ELSE 'flat' END AS trend
FROM x WHERE period = last
