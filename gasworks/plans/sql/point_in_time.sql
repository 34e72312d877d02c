WITH fridays AS (
    SELECT CAST(d AS DATE) AS friday
    FROM (SELECT UNNEST(generate_series(CAST(MIN(ingested_at) AS DATE), CAST(MAX(ingested_at) AS DATE), INTERVAL 1 DAY)) AS d
          FROM gas_series)
    WHERE dayofweek(d) = 5
), runs AS (
    SELECT DISTINCT dataset, series_id, region, period, ingested_at, value FROM gas_series
), ranked AS (
    SELECT friday, r.*, ROW_NUMBER() OVER (
        PARTITION BY friday, dataset, series_id, region ORDER BY period DESC, ingested_at DESC, value DESC) AS n
    FROM fridays JOIN runs AS r ON r.ingested_at < friday + INTERVAL 1 DAY
)
SELECT friday, dataset, series_id, region, period, value, ingested_at AS known_at
FROM ranked WHERE n = 1
