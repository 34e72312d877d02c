WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, period) AS mi FROM gas_series WHERE dataset = 'eia_lng_exports'),
cur AS (SELECT series_id, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
t AS (SELECT period, value AS total FROM cur WHERE series_id = 'lng_export_total'),
x AS (SELECT *, lag(total) OVER (ORDER BY period) AS prev, row_number() OVER (ORDER BY period) AS rn, count(*) OVER () AS n,
        max(period) OVER () AS last,
        sum(total) OVER (ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS t12,
        sum(total) OVER (ORDER BY period ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) AS p12 FROM t),
l AS (SELECT *, make_date(CAST(year(period) - 1 AS BIGINT), CAST(month(period) AS BIGINT), 1) + CAST(day(period) - 1 AS INTEGER) AS target FROM x WHERE period = last AND n >= 2),
ya AS (SELECT t.total AS yt, row_number() OVER (ORDER BY abs(t.period - l.target), t.period) AS k
       FROM t, l WHERE t.period < l.period AND abs(t.period - l.target) < 40)
SELECT l.period, l.total, l.total - l.prev AS change_1, CASE WHEN l.prev > 0 THEN (l.total - l.prev) / l.prev * 100 END AS pct_1,
  l.total - ya.yt AS yoy_change, l.t12 AS total_12, CASE WHEN l.rn >= 24 THEN l.t12 - l.p12 END AS change_12
FROM l LEFT JOIN ya ON ya.k = 1
