WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, period) AS mi FROM gas_series WHERE dataset = 'eia_lng_exports'),
cur AS (SELECT series_id, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
tot AS (SELECT period, value AS total, row_number() OVER (ORDER BY period DESC) AS rn, count(*) OVER () AS n
        FROM cur WHERE series_id = 'lng_export_total'),
g AS (SELECT t.period, t.total, x.region, x.o FROM tot t
      CROSS JOIN (VALUES ('Europe', 0), ('Asia', 1), ('LatAm', 2), ('Other', 3)) x(region, o) WHERE t.rn <= 36 AND t.n >= 3),
j AS (SELECT g.*, CASE WHEN c.value IS NOT NULL AND g.total > 0 THEN c.value / g.total * 100 ELSE 0 END AS share
      FROM g LEFT JOIN cur c ON c.period = g.period AND c.series_id = 'lng_export_region_' || lower(g.region)),
sj AS (SELECT *, sum(share) OVER (PARTITION BY period) AS ts FROM j),
sh AS (SELECT period, region, o, CASE WHEN ts > 101 THEN share * 100 / ts ELSE share END AS share FROM sj),
pr AS (SELECT period, row_number() OVER (ORDER BY period DESC) AS k FROM (SELECT DISTINCT period FROM sh)),
x AS (SELECT a.region, a.o, a.period, a.share, a.share - b.share AS change FROM sh a JOIN pr pa ON a.period = pa.period AND pa.k = 1
      JOIN sh b ON b.region = a.region JOIN pr pb ON b.period = pb.period AND pb.k = 2)
SELECT (SELECT max(period) FROM x) AS period, (SELECT region FROM x ORDER BY share DESC, o LIMIT 1) AS leader,
  (SELECT share FROM x ORDER BY share DESC, o LIMIT 1) AS leader_share,
  (SELECT share FROM x WHERE region = 'Europe') AS europe_share, (SELECT change FROM x WHERE region = 'Europe') AS europe_change,
  (SELECT share FROM x WHERE region = 'Asia') AS asia_share, (SELECT change FROM x WHERE region = 'Asia') AS asia_change,
  (SELECT region FROM x ORDER BY abs(change) DESC, o LIMIT 1) AS mover,
  (SELECT change FROM x ORDER BY abs(change) DESC, o LIMIT 1) AS mover_change
FROM (SELECT count(*) AS n FROM x) WHERE n > 0
