WITH r AS (SELECT series_id, period, ingested_at, CASE WHEN dataset = 'eia_supply' THEN value / 1000 ELSE value END AS value
  FROM gas_series WHERE (dataset = 'eia_supply' AND region = 'US48') OR (dataset = 'eia_lng_exports' AND series_id = 'lng_export_total')),
x AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, period) AS mi FROM r),
c AS (SELECT series_id, period, max(value) AS value FROM x WHERE ingested_at = mi GROUP BY ALL),
m AS (SELECT p.period, p.value AS production, coalesce(o.value, 0) AS supplemental, w.value AS withdrawals, i.value AS injections,
        e.value AS exports, u.value AS reported
      FROM c p JOIN c w ON w.period = p.period AND w.series_id = 'supply_saw' JOIN c i ON i.period = p.period AND i.series_id = 'supply_sai'
      JOIN c e ON e.period = p.period AND e.series_id = 'lng_export_total'
      LEFT JOIN c o ON o.period = p.period AND o.series_id = 'supply_ovi' LEFT JOIN c u ON u.period = p.period AND u.series_id = 'supply_vc0'
      WHERE p.series_id = 'supply_fpd')
SELECT period, production, supplemental, withdrawals, injections, exports,
  production + supplemental + withdrawals - injections - exports AS implied, reported,
  production + supplemental + withdrawals - injections - exports - reported AS gap
FROM m
