WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL), ref AS (SELECT CAST(timezone('UTC', max(ingested_at)) AS DATE) AS d FROM gas_series)
SELECT series_id, region, CAST(weekofyear(period) AS INTEGER) AS iso_week, min(value) AS min, max(value) AS max,
  avg(value) AS mean, count(value) AS count,
  list_sort(list(value))[CAST(floor(count(value) * 0.25) AS BIGINT) + 1] AS p25,
  list_sort(list(value))[CAST(floor(count(value) * 0.75) AS BIGINT) + 1] AS p75
FROM cur, ref WHERE year(period) BETWEEN year(d) - 5 AND year(d) - 1
GROUP BY dataset, series_id, region, iso_week
