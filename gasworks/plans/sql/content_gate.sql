WITH d AS (SELECT download_id, source, fetched_at, CAST(octet_length(content) AS BIGINT) AS n_bytes, sha256(content) AS sha FROM rig_downloads),
v AS (SELECT *, lag(sha) OVER (PARTITION BY source ORDER BY fetched_at, download_id) AS prev FROM d WHERE n_bytes >= 1000)
SELECT download_id, source, CASE WHEN prev = sha THEN 'skipped' ELSE 'accepted' END AS decision, n_bytes, sha AS sha256 FROM v
UNION ALL SELECT download_id, source, 'rejected', n_bytes, sha FROM d WHERE n_bytes < 1000
