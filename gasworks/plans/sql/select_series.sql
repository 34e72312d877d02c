WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, region, period) AS mi FROM gas_series WHERE dataset = 'baker_hughes_weekly'),
cur AS (SELECT series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL)
SELECT series_id, region, period, value FROM cur WHERE starts_with(series_id, 'bh_rollup_basin_')
