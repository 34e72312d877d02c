WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, region, period) AS mi FROM gas_series WHERE dataset = 'gie_agsi'),
cur AS (SELECT series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
lf AS (SELECT region, period, value, list_position(['DE', 'FR', 'IT', 'NL', 'ES', 'AT', 'BE', 'CZ', 'HU', 'PL'], region) AS o,
        max(period) OVER (PARTITION BY series_id, region) AS last FROM cur
      WHERE region IN ('DE', 'FR', 'IT', 'NL', 'ES', 'AT', 'BE', 'CZ', 'HU', 'PL') AND series_id = 'gie_storage_' || lower(region) || '_full_pct'),
lo AS (SELECT region, value, period FROM lf WHERE period = last ORDER BY value, o LIMIT 1),
hi AS (SELECT region, value, period FROM lf WHERE period = last ORDER BY value DESC, o DESC LIMIT 1)
SELECT lo.region AS lowest, lo.value AS lowest_fill, lo.period AS lowest_period,
  hi.region AS highest, hi.value AS highest_fill, hi.period AS highest_period FROM lo, hi
