WITH x AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY timestamp_utc DESC, run_id DESC) AS rn FROM health_log),
f AS (SELECT source, replace(replace(replace(substr(coalesce(error, ''), 1, 200), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS error
      FROM x WHERE rn = 1 AND status = 'failed')
SELECT source, error, CAST(row_number() OVER (ORDER BY source) AS INTEGER) AS rank FROM f
