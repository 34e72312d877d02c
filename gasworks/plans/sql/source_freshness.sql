WITH now AS (SELECT epoch(max(ingested_at)) AS t FROM gas_series),
l AS (SELECT dataset, max(period) AS p FROM gas_series GROUP BY dataset),
x AS (SELECT dataset, p,
  CASE dataset WHEN 'eia_storage' THEN p + 6 WHEN 'baker_hughes_weekly' THEN p WHEN 'gie_agsi' THEN p + 1
    WHEN 'eia_supply' THEN last_day(CAST(p + INTERVAL 2 MONTH AS DATE)) WHEN 'eia_lng_exports' THEN last_day(CAST(p + INTERVAL 2 MONTH AS DATE)) END AS published,
  CASE dataset WHEN 'eia_storage' THEN 1 WHEN 'baker_hughes_weekly' THEN 1 WHEN 'gie_agsi' THEN 1 WHEN 'eia_supply' THEN 14 WHEN 'eia_lng_exports' THEN 5 END AS grace,
  CASE dataset WHEN 'eia_storage' THEN 7 WHEN 'baker_hughes_weekly' THEN 7 WHEN 'gie_agsi' THEN 3 WHEN 'eia_supply' THEN 30 WHEN 'eia_lng_exports' THEN 30 END AS critical
  FROM l),
y AS (SELECT *, CASE dataset WHEN 'eia_storage' THEN published + 7 WHEN 'baker_hughes_weekly' THEN published + 7
    WHEN 'gie_agsi' THEN published + 1 WHEN 'eia_supply' THEN last_day(CAST(p + INTERVAL 3 MONTH AS DATE))
    WHEN 'eia_lng_exports' THEN last_day(CAST(p + INTERVAL 3 MONTH AS DATE)) END AS next_due FROM x),
z AS (SELECT y.*, CAST(greatest(0, floor((now.t - epoch(CAST(published AS TIMESTAMP))) / 86400)) AS INTEGER) AS age_days,
  CAST(floor((epoch(CAST(next_due AS TIMESTAMP)) - now.t) / 86400) AS INTEGER) AS until_days FROM y, now)
SELECT dataset, p AS latest_period, published, next_due, age_days, until_days,
  CASE WHEN until_days IS NULL OR until_days >= -grace THEN 'fresh' WHEN until_days >= -(grace + critical) THEN 'stale' ELSE 'critical' END AS status
FROM z
