WITH s AS (SELECT * FROM gas_series WHERE dataset = 'eia_storage'),
pick AS (SELECT CASE min(CASE region WHEN 'Lower 48' THEN 1 WHEN 'NA' THEN 2 WHEN 'Lower48' THEN 3 WHEN 'U.S.' THEN 4 END)
          WHEN 1 THEN 'Lower 48' WHEN 2 THEN 'NA' WHEN 3 THEN 'Lower48' WHEN 4 THEN 'U.S.' END AS region FROM s),
r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, region, period) AS mi FROM s),
cur AS (SELECT series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL)
SELECT s.period, pick.region AS label, max(s.value) AS total FROM s JOIN pick ON s.region = pick.region GROUP BY s.period, pick.region
UNION ALL
SELECT period, 'NA (summed)' AS label, sum(value) AS total FROM cur WHERE (SELECT region FROM pick) IS NULL GROUP BY period
