WITH ref AS (SELECT CAST(timezone('UTC', max(ingested_at)) AS DATE) AS d FROM gas_series),
t AS (SELECT period, max(value) AS total FROM gas_series WHERE dataset = 'eia_storage' GROUP BY period),
x AS (SELECT *, lag(total) OVER (ORDER BY period) AS prev, count(*) OVER () AS n, max(period) OVER () AS last FROM t),
env AS (SELECT weekofyear(period) AS wk, avg(total) AS mean FROM t, ref WHERE year(period) BETWEEN year(d) - 5 AND year(d) - 1 GROUP BY wk),
l AS (SELECT *, make_date(CAST(year(period) - 1 AS BIGINT), CAST(month(period) AS BIGINT), 1) + CAST(day(period) - 1 AS INTEGER) AS target FROM x WHERE period = last AND n >= 2),
ya AS (SELECT t.period AS yp, t.total AS yt, row_number() OVER (ORDER BY abs(t.period - l.target), t.period) AS k
       FROM t, l WHERE t.period < l.period AND abs(t.period - l.target) < 10)
SELECT l.period, l.total, l.total - l.prev AS change_1,
  CASE WHEN l.total - l.prev > 0 THEN 'build' WHEN l.total - l.prev < 0 THEN 'draw' ELSE 'flat' END AS flow,
  env.mean AS seasonal_mean, l.total - env.mean AS deviation,
  CASE WHEN env.mean <> 0 THEN (l.total - env.mean) / env.mean * 100 END AS deviation_pct,
  ya.yp AS ya_period, ya.yt AS ya_total, l.total - ya.yt AS yoy_change
FROM l LEFT JOIN env ON weekofyear(l.period) = env.wk LEFT JOIN ya ON ya.k = 1
