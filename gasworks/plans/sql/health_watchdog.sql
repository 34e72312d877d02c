WITH x AS (SELECT *, CAST(status = 'failed' AS INTEGER) AS f FROM health_log),
d AS (SELECT *, f - coalesce(lag(f) OVER (PARTITION BY source ORDER BY timestamp_utc, run_id), 0) AS delta FROM x),
c AS (SELECT *, sum(delta) OVER (ORDER BY timestamp_utc, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS failing,
        date_trunc('hour', timezone('UTC', timestamp_utc)) AS hour FROM d),
h AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY timestamp_utc, run_id) AS k FROM c WHERE failing > 0)
SELECT 'health_snapshot_' || strftime(hour, '%Y-%m-%d-%H') AS dedup_key, hour, timestamp_utc AS first_at,
  CAST(failing AS INTEGER) AS failing FROM h WHERE k = 1
