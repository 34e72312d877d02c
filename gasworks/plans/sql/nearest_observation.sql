WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY dataset, series_id, region, period) AS mi FROM gas_series),
cur AS (SELECT dataset, series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL),
p AS (SELECT unnest([DATE '2015-06-01', DATE '2020-02-29', DATE '2023-07-04', DATE '2025-12-31', DATE '2026-03-15', DATE '2030-01-01']) AS probe),
m AS (SELECT c.series_id, c.region, p.probe, c.period, c.value, abs(c.period - p.probe) AS distance_days,
        row_number() OVER (PARTITION BY c.dataset, c.series_id, c.region, p.probe ORDER BY abs(c.period - p.probe), c.period) AS rn
      FROM cur c CROSS JOIN p)
SELECT series_id, region, probe, period, value, CAST(distance_days AS INTEGER) AS distance_days FROM m WHERE rn = 1
