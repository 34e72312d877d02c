WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL)
SELECT series_id, region, period, value, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dataset, series_id, region ORDER BY period DESC) AS INTEGER) AS rank FROM cur) WHERE rank <= 12
