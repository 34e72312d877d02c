WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, region, period) AS mi FROM gas_series WHERE dataset = 'baker_hughes_weekly'),
cur AS (SELECT series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
m AS (SELECT * FROM cur WHERE list_contains(list_transform(['permian', 'marcellus', 'haynesville', 'eagle_ford', 'dj_niobrara', 'bakken', 'utica', 'cana_woodford', 'arkoma_woodford', 'ardmore_woodford', 'barnett', 'granite_wash', 'fayetteville', 'mississippian', 'williston'], lambda s: 'bh_rollup_basin_' || s || '_gas'), series_id)),
p AS (SELECT DISTINCT period FROM m), k AS (SELECT DISTINCT series_id, region FROM m)
SELECT k.series_id, k.region, p.period, coalesce(m.value, 0) AS value, m.value IS NULL AS filled
FROM k CROSS JOIN p LEFT JOIN m ON m.series_id = k.series_id AND m.region IS NOT DISTINCT FROM k.region AND m.period = p.period
