WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, region, period) AS mi FROM gas_series WHERE dataset = 'gie_agsi'),
cur AS (SELECT series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
w AS (SELECT region, max(value) AS weight FROM cur WHERE region IN ('DE', 'FR', 'IT', 'NL', 'ES', 'AT', 'BE', 'CZ', 'HU', 'PL')
        AND series_id = 'gie_storage_' || lower(region) || '_gas_in_storage' GROUP BY region HAVING max(value) > 0),
wf AS (SELECT c.period, sum(c.value * w.weight) / sum(w.weight) AS fill, CAST(count(*) AS INTEGER) AS countries
       FROM cur c JOIN w ON c.region = w.region WHERE c.series_id = 'gie_storage_' || lower(c.region) || '_full_pct' GROUP BY c.period),
s AS (SELECT period, max(value) AS storage FROM gas_series WHERE dataset = 'eia_storage' GROUP BY period),
a AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
c AS (SELECT dataset, series_id, region, period, max(value) AS value FROM a WHERE ingested_at = mi GROUP BY ALL)
SELECT s.period, s.storage, s.storage - b.storage AS storage_change, t.value AS total_rigs, g.value AS gas_rigs, wf.fill AS eu_fill,
  p.value / 1000 / day(last_day(s.period)) AS production, u.value / 1000 / day(last_day(s.period)) AS consumption,
  e.value / day(last_day(s.period)) AS exports
FROM s LEFT JOIN s b ON b.period = s.period - 7 LEFT JOIN wf ON wf.period = s.period
LEFT JOIN c t ON t.period = s.period AND (t.dataset, t.series_id, t.region) = ('baker_hughes_weekly', 'bh_rollup_us_total', 'United States')
LEFT JOIN c g ON g.period = s.period AND (g.dataset, g.series_id, g.region) = ('baker_hughes_weekly', 'bh_rollup_us_gas', 'United States')
LEFT JOIN c p ON p.period = date_trunc('month', s.period) AND (p.dataset, p.series_id, p.region) = ('eia_supply', 'supply_fpd', 'US48')
LEFT JOIN c u ON u.period = date_trunc('month', s.period) AND (u.dataset, u.series_id, u.region) = ('eia_supply', 'supply_vc0', 'US48')
LEFT JOIN c e ON e.period = date_trunc('month', s.period) AND (e.dataset, e.series_id, e.region) = ('eia_lng_exports', 'lng_export_total', 'ALL')
