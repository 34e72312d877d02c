WITH x AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY timestamp_utc DESC, run_id DESC) AS rn FROM health_log)
SELECT c.source, c.status, c.timestamp_utc, c.error, c.metadata, p.status AS prev_status, p.timestamp_utc AS prev_timestamp_utc
FROM x c LEFT JOIN x p ON p.source = c.source AND p.rn = 2 WHERE c.rn = 1
