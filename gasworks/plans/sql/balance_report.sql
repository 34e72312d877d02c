WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, region, period) AS mi FROM gas_series WHERE dataset = 'eia_supply'),
cur AS (SELECT series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
x AS (SELECT *, lag(value, 12) OVER (PARTITION BY series_id, region ORDER BY period) AS l12,
        max(period) OVER (PARTITION BY series_id, region) AS last FROM cur
      WHERE series_id IN ('supply_fpd', 'supply_vc0') AND region = 'US48'),
y AS (SELECT series_id, period, value / 1000 AS bcf, CASE WHEN l12 <> 0 THEN (value - l12) / l12 * 100 END AS pct FROM x WHERE period = last),
p AS (SELECT * FROM y WHERE series_id = 'supply_fpd'), c AS (SELECT * FROM y WHERE series_id = 'supply_vc0')
SELECT p.period AS prod_period, p.bcf AS production_bcf, p.pct AS prod_pct_12, c.period AS cons_period,
  c.bcf AS consumption_bcf, c.pct AS cons_pct_12, p.bcf - c.bcf AS balance_bcf FROM p, c
