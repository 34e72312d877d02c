WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, period) AS mi FROM gas_series WHERE dataset = 'baker_hughes_weekly'),
cur AS (SELECT series_id, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
b AS (SELECT unnest(['permian', 'marcellus', 'haynesville', 'eagle_ford', 'dj_niobrara', 'bakken', 'utica', 'cana_woodford', 'arkoma_woodford', 'ardmore_woodford', 'barnett', 'granite_wash', 'fayetteville', 'mississippian', 'williston']) AS basin),
g AS (SELECT b.basin, c.period, c.value FROM b JOIN cur c ON c.series_id = 'bh_rollup_basin_' || b.basin || '_gas'),
lt AS (SELECT basin, value FROM (SELECT *, max(period) OVER (PARTITION BY basin) AS last FROM g) WHERE period = last),
top AS (SELECT basin FROM lt ORDER BY value DESC, basin LIMIT 6),
ch AS (SELECT g.* FROM g JOIN top USING (basin)),
st AS (SELECT CAST(max(period) - INTERVAL 24 MONTH AS DATE) AS s FROM ch),
pe AS (SELECT DISTINCT period FROM ch, st WHERE period >= s),
grid AS (SELECT pe.period, top.basin FROM pe CROSS JOIN top WHERE (SELECT count(*) FROM pe) >= 2),
j AS (SELECT grid.period, grid.basin, coalesce(ch.value, 0) AS gas FROM grid
      LEFT JOIN ch ON ch.basin = grid.basin AND ch.period = grid.period),
ks AS (SELECT period, basin, CASE WHEN sum(gas) OVER (PARTITION BY period) > 0 THEN gas / sum(gas) OVER (PARTITION BY period) * 100
  ELSE 0 END AS share FROM j),
o AS (SELECT basin, row_number() OVER (ORDER BY sum(share) DESC, basin) AS ordinal FROM ks GROUP BY basin)
SELECT ks.period, ks.basin, ks.share,
  coalesce(sum(ks.share) OVER (PARTITION BY ks.period ORDER BY o.ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lower,
  coalesce(sum(ks.share) OVER (PARTITION BY ks.period ORDER BY o.ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + ks.share AS upper
FROM ks JOIN o USING (basin)
