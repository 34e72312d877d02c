WITH x AS (SELECT *, row_number() OVER o AS n, count(*) FILTER (status <> 'failed') OVER o AS others FROM health_log
  WINDOW o AS (PARTITION BY source ORDER BY timestamp_utc, run_id ROWS UNBOUNDED PRECEDING)),
f AS (SELECT source, others, arg_min(run_id, n) AS first_run_id, min(timestamp_utc) AS started_at, count(*) AS failed_runs, min(n) AS n
      FROM x WHERE status = 'failed' GROUP BY source, others)
SELECT f.source, f.first_run_id, f.started_at, e.timestamp_utc AS ended_at,
  (epoch_us(e.timestamp_utc) - epoch_us(f.started_at)) / 3600000000 AS hours, f.failed_runs, s.error AS first_error
FROM f JOIN x s ON s.source = f.source AND s.n = f.n
LEFT JOIN x e ON e.source = f.source AND e.status <> 'failed' AND e.others = f.others + 1
