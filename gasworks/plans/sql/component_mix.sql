WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, period) AS mi FROM gas_series WHERE dataset = 'baker_hughes_weekly'),
cur AS (SELECT series_id, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
b AS (SELECT unnest(['permian', 'marcellus', 'haynesville', 'eagle_ford', 'dj_niobrara', 'bakken', 'utica', 'cana_woodford', 'arkoma_woodford', 'ardmore_woodford', 'barnett', 'granite_wash', 'fayetteville', 'mississippian', 'williston']) AS basin),
tot AS (SELECT b.basin, c.period, c.value, max(c.period) OVER (PARTITION BY b.basin) AS last FROM b
        JOIN cur c ON c.series_id = 'bh_rollup_basin_' || b.basin),
j AS (SELECT l.basin, l.period, l.value AS total, coalesce(g.value, 0) AS gas, coalesce(o.value, 0) AS oil FROM tot l
      LEFT JOIN cur g ON g.series_id = 'bh_rollup_basin_' || l.basin || '_gas' AND g.period = l.period
      LEFT JOIN cur o ON o.series_id = 'bh_rollup_basin_' || l.basin || '_oil' AND o.period = l.period
      WHERE l.period = l.last),
k AS (SELECT *, CASE WHEN total > 0 THEN greatest(0, least(100, gas / total * 100)) ELSE 0 END AS gas_share FROM j)
SELECT basin, period, total, gas, oil, gas_share,
  CASE WHEN gas_share >= 70 THEN 'gas' WHEN gas_share >= 30 THEN 'mixed' ELSE 'oil' END AS mix FROM k
