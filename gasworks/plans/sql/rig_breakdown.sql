WITH w AS (SELECT download_id FROM rig_downloads ORDER BY fetched_at DESC, download_id DESC LIMIT 1),
s0 AS (SELECT r.*, TRY_CAST(trim(rig_count) AS DOUBLE) AS rc FROM rig_sheet_rows r JOIN w ON r.workbook_id = w.download_id),
s AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(publish_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(publish_date, '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(publish_date, '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(lpad(split_part(publish_date, '-', 1), 2, '0') || '-'
      || lpad(split_part(publish_date, '-', 2), 2, '0') || '-' || split_part(publish_date, '-', 3), '%d-%m-%Y') AS DATE) END) AS period,
  CASE WHEN rc IS NOT NULL AND isfinite(rc) THEN trunc(rc) ELSE 0 END AS value FROM s0),
k AS (SELECT period, country, basin, state_province, trajectory, value FROM s WHERE period IS NOT NULL),
g AS (SELECT period, 1 AS level, country, NULL AS basin, NULL AS state_province, NULL AS trajectory, CAST(sum(value) AS BIGINT) AS rigs FROM k GROUP BY period, country
  UNION ALL SELECT period, 2 AS level, country, basin, NULL AS state_province, NULL AS trajectory, CAST(sum(value) AS BIGINT) AS rigs FROM k GROUP BY period, country, basin
  UNION ALL SELECT period, 3 AS level, country, basin, state_province, NULL AS trajectory, CAST(sum(value) AS BIGINT) AS rigs FROM k GROUP BY period, country, basin, state_province
  UNION ALL SELECT period, 4 AS level, country, basin, state_province, trajectory, CAST(sum(value) AS BIGINT) AS rigs FROM k GROUP BY period, country, basin, state_province, trajectory),
y AS (SELECT g.*, CASE WHEN g.period - 364 IN (SELECT period FROM k) THEN coalesce(a.rigs, 0) END AS year_ago
      FROM g LEFT JOIN g a ON a.period = g.period - 364 AND a.level = g.level AND a.country IS NOT DISTINCT FROM g.country
        AND a.basin IS NOT DISTINCT FROM g.basin AND a.state_province IS NOT DISTINCT FROM g.state_province
        AND a.trajectory IS NOT DISTINCT FROM g.trajectory)
SELECT *, rigs - year_ago AS change FROM y
