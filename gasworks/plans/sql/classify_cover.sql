WITH ref AS (SELECT CAST(timezone('UTC', max(ingested_at)) AS DATE) AS d FROM gas_series),
s AS (SELECT period, max(value) AS storage FROM gas_series WHERE dataset = 'eia_storage' GROUP BY period),
ru AS (SELECT *, max(ingested_at) OVER (PARTITION BY period) AS mi FROM gas_series
       WHERE dataset = 'eia_supply' AND series_id = 'supply_vc0' AND region = 'US48'),
u AS (SELECT period, max(value) AS value FROM ru WHERE ingested_at = mi GROUP BY period),
du AS (SELECT year(period) AS y, month(period) AS m, value / 1000 / day(last_day(period)) AS daily FROM u
       WHERE value / 1000 / day(last_day(period)) > 0),
av AS (SELECT m, avg(daily) AS a FROM du GROUP BY m),
j AS (SELECT s.period, s.storage, p.daily AS pd, av.a FROM s LEFT JOIN du p ON p.y = year(s.period) - 1 AND p.m = month(s.period)
      LEFT JOIN av ON av.m = month(s.period)),
dc AS (SELECT period, storage, coalesce(pd, a) AS daily_use, storage / coalesce(pd, a) AS cover_days,
         CASE WHEN pd IS NOT NULL THEN 'prior-year' ELSE 'historical-avg' END AS basis
       FROM j WHERE coalesce(pd, a) IS NOT NULL AND isfinite(storage / coalesce(pd, a))),
ce AS (SELECT CAST(weekofyear(period) AS INTEGER) AS iso_week, min(cover_days) AS min, max(cover_days) AS max,
         count(cover_days) AS count, list_sort(list(cover_days))[CAST(floor(count(cover_days) / 2) AS BIGINT) + 1] AS median
       FROM dc, ref WHERE year(period) BETWEEN year(d) - 5 AND year(d) - 1 GROUP BY iso_week),
l AS (SELECT * FROM dc ORDER BY period DESC LIMIT 1),
p AS (SELECT l.period, l.cover_days, CASE WHEN ce.min IS NULL THEN NULL WHEN ce.max = ce.min THEN 0.5
        ELSE (l.cover_days - ce.min) / (ce.max - ce.min) END AS position
      FROM l LEFT JOIN ce ON ce.iso_week = weekofyear(l.period))
SELECT period, cover_days, position, CASE WHEN position IS NULL THEN 'normal' WHEN position < 0.10 THEN 'critical'
  WHEN position < 0.30 THEN 'low' WHEN position < 0.70 THEN 'normal' WHEN position < 0.90 THEN 'elevated' ELSE 'comfortable' END AS status
FROM p
