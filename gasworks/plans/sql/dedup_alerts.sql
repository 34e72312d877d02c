WITH RECURSIVE a AS (SELECT attempt_id, dedup_key, epoch_us(attempted_at) AS t, send_ok,
    row_number() OVER (PARTITION BY dedup_key ORDER BY attempted_at, attempt_id) AS rn FROM alert_attempts),
l AS (SELECT dedup_key, max(epoch_us(sent_at)) AS s FROM alert_ledger GROUP BY dedup_key),
f AS (SELECT a.dedup_key, a.rn, a.attempt_id,
    CASE WHEN l.s IS NOT NULL AND a.t - l.s < 604800000000 THEN 'suppressed' WHEN a.send_ok THEN 'sent' ELSE 'failed' END AS decision,
    CASE WHEN NOT (l.s IS NOT NULL AND a.t - l.s < 604800000000) AND a.send_ok THEN a.t ELSE l.s END AS last
  FROM a LEFT JOIN l ON l.dedup_key = a.dedup_key WHERE a.rn = 1
  UNION ALL
  SELECT a.dedup_key, a.rn, a.attempt_id,
    CASE WHEN f.last IS NOT NULL AND a.t - f.last < 604800000000 THEN 'suppressed' WHEN a.send_ok THEN 'sent' ELSE 'failed' END,
    CASE WHEN NOT (f.last IS NOT NULL AND a.t - f.last < 604800000000) AND a.send_ok THEN a.t ELSE f.last END
  FROM f JOIN a ON a.dedup_key = f.dedup_key AND a.rn = f.rn + 1)
SELECT attempt_id, dedup_key, decision FROM f
