WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
x AS (SELECT *, weekofyear(period) AS wk, max(period) OVER (PARTITION BY dataset, series_id, region) AS last FROM cur),
y AS (SELECT *, count(value) OVER w AS n, avg(value) OVER w AS a FROM x
      WINDOW w AS (PARTITION BY dataset, series_id, region, wk ORDER BY period ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT series_id, region, period, value, CAST(n AS INTEGER) AS same_week_n, CASE WHEN n >= 3 THEN a END AS same_week_avg FROM y WHERE period = last
