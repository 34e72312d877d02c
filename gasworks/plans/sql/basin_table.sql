WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, period) AS mi FROM gas_series WHERE dataset = 'baker_hughes_weekly'),
cur AS (SELECT series_id, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
b AS (SELECT unnest(['permian', 'marcellus', 'haynesville', 'eagle_ford', 'dj_niobrara', 'bakken', 'utica', 'cana_woodford', 'arkoma_woodford', 'ardmore_woodford', 'barnett', 'granite_wash', 'fayetteville', 'mississippian', 'williston']) AS basin),
t AS (SELECT b.basin, c.period, c.value FROM b JOIN cur c ON c.series_id = 'bh_rollup_basin_' || b.basin),
x AS (SELECT *, value - lag(value, 1) OVER w AS change_1, value - lag(value, 4) OVER w AS change_4,
        value - lag(value, 12) OVER w AS change_12, value - lag(value, 52) OVER w AS change_52,
        avg(value) OVER w52 AS mean_52, min(value) OVER w52 AS min_52, max(value) OVER w52 AS max_52,
        count(value) OVER p AS n, min(value) OVER p AS pmn, max(value) OVER p AS pmx, max(period) OVER (PARTITION BY basin) AS last
      FROM t WINDOW w AS (PARTITION BY basin ORDER BY period),
        w52 AS (PARTITION BY basin ORDER BY period ROWS BETWEEN 51 PRECEDING AND CURRENT ROW),
        p AS (PARTITION BY basin ORDER BY period ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING)),
l AS (SELECT x.*, x.value AS total, coalesce(g.value, 0) AS gas FROM x
      LEFT JOIN cur g ON g.series_id = 'bh_rollup_basin_' || x.basin || '_gas' AND g.period = x.period WHERE x.period = x.last),
k AS (SELECT *, CASE WHEN total > 0 THEN greatest(0, least(100, gas / total * 100)) ELSE 0 END AS gas_share FROM l)
SELECT basin, period, value AS latest, change_1, change_4, change_12, change_52, mean_52, min_52, max_52,
  CASE WHEN n >= 4 AND value > pmx THEN 'high' WHEN n >= 4 AND value < pmn THEN 'low' END AS breakout, gas_share,
  CASE WHEN gas_share >= 70 THEN 'gas' WHEN gas_share >= 30 THEN 'mixed' ELSE 'oil' END AS mix FROM k
