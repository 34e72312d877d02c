WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, period) AS mi FROM gas_series WHERE dataset = 'eia_lng_exports'),
cur AS (SELECT series_id, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
tot AS (SELECT period, value AS total, row_number() OVER (ORDER BY period DESC) AS rn, count(*) OVER () AS n
        FROM cur WHERE series_id = 'lng_export_total'),
g AS (SELECT t.period, t.total, x.region, x.o FROM tot t
      CROSS JOIN (VALUES ('Europe', 0), ('Asia', 1), ('LatAm', 2), ('Other', 3)) x(region, o) WHERE t.rn <= 36 AND t.n >= 3),
j AS (SELECT g.*, CASE WHEN c.value IS NOT NULL AND g.total > 0 THEN c.value / g.total * 100 ELSE 0 END AS share
      FROM g LEFT JOIN cur c ON c.period = g.period AND c.series_id = 'lng_export_region_' || lower(g.region)),
sj AS (SELECT *, sum(share) OVER (PARTITION BY period) AS ts FROM j),
sh AS (SELECT period, region, o, CASE WHEN ts > 101 THEN share * 100 / ts ELSE share END AS share FROM sj)
SELECT period, region, share, coalesce(sum(share) OVER (PARTITION BY period ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lower,
  coalesce(sum(share) OVER (PARTITION BY period ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + share AS upper
FROM sh
