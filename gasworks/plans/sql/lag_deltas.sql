WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
x AS (SELECT *, lag(period, 1) OVER w AS prev_period_1, lag(value, 1) OVER w AS l1, lag(value, 4) OVER w AS l4,
        lag(value, 12) OVER w AS l12, lag(value, 52) OVER w AS l52
      FROM cur WINDOW w AS (PARTITION BY dataset, series_id, region ORDER BY period))
SELECT series_id, region, period, value, prev_period_1, value - l1 AS change_1, value - l4 AS change_4,
  value - l12 AS change_12, value - l52 AS change_52,
  CASE WHEN l1 <> 0 THEN (value - l1) / l1 * 100 END AS pct_1, CASE WHEN l12 <> 0 THEN (value - l12) / l12 * 100 END AS pct_12
FROM x
