WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, period) AS mi FROM gas_series WHERE dataset = 'baker_hughes_weekly'),
cur AS (SELECT series_id, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
x AS (SELECT *, value - lag(value, 1) OVER w AS c1, value - lag(value, 4) OVER w AS c4, max(period) OVER (PARTITION BY series_id) AS last
      FROM cur WHERE series_id IN ('bh_rollup_us_total', 'bh_rollup_us_gas', 'bh_rollup_us_oil', 'bh_rollup_us_horizontal')
      WINDOW w AS (PARTITION BY series_id ORDER BY period)),
l AS (SELECT * FROM x WHERE period = last),
tt AS (SELECT * FROM l WHERE series_id = 'bh_rollup_us_total'), g AS (SELECT * FROM l WHERE series_id = 'bh_rollup_us_gas'),
o AS (SELECT * FROM l WHERE series_id = 'bh_rollup_us_oil'), h AS (SELECT * FROM l WHERE series_id = 'bh_rollup_us_horizontal')
SELECT tt.period, tt.value AS total, tt.c1 AS total_change_1, g.value AS gas, g.c1 AS gas_change_1, g.c4 AS gas_change_4,
  o.value AS oil, o.c1 AS oil_change_1, CASE WHEN tt.value > 0 THEN h.value / tt.value * 100 END AS horizontal_pct,
  CASE WHEN g.c1 > 0 OR g.c4 > 0 THEN 'bullish' WHEN g.c1 < 0 OR g.c4 < 0 THEN 'bearish' ELSE 'neutral' END AS signal
FROM tt LEFT JOIN g ON true LEFT JOIN o ON true LEFT JOIN h ON true
