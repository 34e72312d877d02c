WITH b(position, basin, kind, slug) AS (VALUES (1, 'Marcellus', 'pure_gas', 'marcellus'), (2, 'Haynesville', 'pure_gas', 'haynesville'),
  (3, 'Permian', 'associated', 'permian'), (4, 'Eagle Ford', 'mixed', 'eagle_ford'), (5, 'DJ-Niobrara', 'oil_basin', 'dj_niobrara'),
  (6, 'Bakken', 'oil_basin', 'bakken')),
r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, period) AS mi FROM gas_series WHERE dataset = 'baker_hughes_weekly'),
c AS (SELECT series_id, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
g AS (SELECT series_id, list(value ORDER BY period) AS v, max(period) AS period FROM c GROUP BY series_id),
l AS (SELECT b.*, g.period, v, v[-1] AS value, v[-1] - v[greatest(len(v) - 4, 1)] AS change_4
      FROM b LEFT JOIN g ON g.series_id = 'bh_rollup_basin_' || slug)
SELECT position, basin, kind, period, value, change_4, CASE WHEN change_4 > 1 THEN 'accel' WHEN change_4 < -1 THEN 'decel'
  WHEN change_4 IS NOT NULL THEN 'flat' END AS trend, v[-12:] AS trail
FROM l
