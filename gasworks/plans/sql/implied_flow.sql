WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, region, period) AS mi FROM gas_series WHERE dataset = 'eia_supply'),
cur AS (SELECT series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
b AS (SELECT region, period, max(value) FILTER (WHERE series_id = 'supply_fpd') AS p, max(value) FILTER (WHERE series_id = 'supply_vc0') AS c
      FROM cur WHERE series_id IN ('supply_fpd', 'supply_vc0') GROUP BY region, period)
SELECT region, period, p / 1000 AS production_bcf, c / 1000 AS consumption_bcf, p / 1000 - c / 1000 AS implied_bcf,
  CASE WHEN p / 1000 - c / 1000 >= 0 THEN 'net injection' ELSE 'net withdrawal' END AS direction
FROM b WHERE p IS NOT NULL AND c IS NOT NULL
