WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, region, period) AS mi FROM gas_series WHERE dataset = 'gie_agsi'),
cur AS (SELECT series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
w AS (SELECT region, max(value) AS weight FROM cur WHERE region IN ('DE', 'FR', 'IT', 'NL', 'ES', 'AT', 'BE', 'CZ', 'HU', 'PL')
        AND series_id = 'gie_storage_' || lower(region) || '_gas_in_storage' GROUP BY region HAVING max(value) > 0),
wf AS (SELECT c.period, sum(c.value * w.weight) / sum(w.weight) AS fill, CAST(count(*) AS INTEGER) AS countries
       FROM cur c JOIN w ON c.region = w.region WHERE c.series_id = 'gie_storage_' || lower(c.region) || '_full_pct' GROUP BY c.period)
SELECT period, fill, countries FROM wf
