WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
x AS (SELECT *, row_number() OVER (PARTITION BY dataset, series_id, region ORDER BY period DESC) AS rd FROM cur),
y AS (SELECT *, count(*) OVER (PARTITION BY dataset, series_id, region) AS n FROM x WHERE rd <= 730)
SELECT series_id, region, period, value FROM y WHERE (n - rd) % greatest(1, n // 200) = 0
