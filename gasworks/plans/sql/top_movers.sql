WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, period) AS mi FROM gas_series WHERE dataset = 'baker_hughes_weekly'),
cur AS (SELECT series_id, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
w AS (SELECT period, row_number() OVER (ORDER BY period DESC) AS k FROM cur WHERE series_id = 'bh_rollup_us_total'),
b AS (SELECT 'bh_rollup_basin_' || unnest(['permian', 'marcellus', 'haynesville', 'eagle_ford', 'dj_niobrara', 'bakken', 'utica', 'cana_woodford', 'arkoma_woodford', 'ardmore_woodford', 'barnett', 'granite_wash', 'fayetteville', 'mississippian', 'williston']) AS series_id),
t AS (SELECT c.series_id, max(c.value) FILTER (WHERE w.k = 1) AS later, max(c.value) FILTER (WHERE w.k = 2) AS earlier
      FROM cur c JOIN w ON c.period = w.period AND w.k <= 2 JOIN b ON c.series_id = b.series_id GROUP BY c.series_id),
ch AS (SELECT series_id, later - earlier AS change FROM t WHERE later IS NOT NULL AND earlier IS NOT NULL),
lo AS (SELECT * FROM ch ORDER BY change, series_id LIMIT 3),
hi AS (SELECT * FROM ch ORDER BY change DESC, series_id LIMIT 3),
u AS (SELECT * FROM lo UNION SELECT * FROM hi)
SELECT series_id, change, CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS side FROM u WHERE abs(change) >= 1
