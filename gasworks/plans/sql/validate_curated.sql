WITH current AS (
    SELECT dataset, series_id, region, period, value FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY dataset, series_id, region, period ORDER BY ingested_at DESC, value DESC) AS n
        FROM gas_series)
    WHERE n = 1
), steps(dataset, step) AS (
    VALUES ('gie_agsi', 'day'), ('eia_storage', 'week'), ('baker_hughes_weekly', 'week'),
           ('eia_supply', 'month'), ('eia_lng_exports', 'month')
), held AS (
    SELECT DISTINCT dataset, series_id, region, step, CAST(date_trunc(step, period) AS DATE) AS start
    FROM current JOIN steps USING (dataset)
    WHERE NOT starts_with(series_id, 'bh_granular_') AND NOT starts_with(series_id, 'bh_rollup_basin_')
      AND (NOT starts_with(series_id, 'lng_export_') OR series_id = 'lng_export_total')
), spans AS (
    SELECT dataset, series_id, region, step, MIN(start) AS first, MAX(start) AS last
    FROM held GROUP BY ALL
), expected AS (
    SELECT dataset, series_id, region, CAST(UNNEST(generate_series(
        first, last, CASE step WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY ELSE INTERVAL 1 MONTH END)) AS DATE) AS start
    FROM spans
), parts AS (
    SELECT 'lng_export_total' AS total, dataset, period, SUM(value) AS expected, 0.00025 AS allowed
    FROM current WHERE starts_with(series_id, 'lng_export_region_') GROUP BY dataset, period
    UNION ALL
    SELECT 'bh_rollup_na_total', dataset, period, SUM(value), 0
    FROM current WHERE series_id IN ('bh_rollup_us_total', 'bh_rollup_canada_total')
    GROUP BY dataset, period HAVING COUNT(DISTINCT series_id) = 2
)
SELECT dataset, series_id, region, start AS period, 'missing' AS problem, CAST(NULL AS DOUBLE) AS expected, CAST(NULL AS DOUBLE) AS found
FROM expected AS e
WHERE NOT EXISTS (SELECT 1 FROM held AS h WHERE h.dataset = e.dataset AND h.series_id = e.series_id
                  AND h.region IS NOT DISTINCT FROM e.region AND h.start = e.start)
UNION ALL
SELECT c.dataset, c.series_id, c.region, c.period, 'unbalanced', p.expected, c.value
FROM current AS c JOIN parts AS p ON c.series_id = p.total AND c.dataset = p.dataset AND c.period = p.period
WHERE ABS(c.value - p.expected) > p.allowed
