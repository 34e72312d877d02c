WITH w AS (SELECT download_id FROM rig_downloads ORDER BY fetched_at DESC, download_id DESC LIMIT 1),
s0 AS (SELECT r.*, TRY_CAST(trim(rig_count) AS DOUBLE) AS rc FROM rig_sheet_rows r JOIN w ON r.workbook_id = w.download_id),
s AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(publish_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(publish_date, '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(publish_date, '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(lpad(split_part(publish_date, '-', 1), 2, '0') || '-'
      || lpad(split_part(publish_date, '-', 2), 2, '0') || '-' || split_part(publish_date, '-', 3), '%d-%m-%Y') AS DATE) END) AS period,
  CASE WHEN rc IS NOT NULL AND isfinite(rc) THEN trunc(rc) ELSE 0 END AS value FROM s0),
k AS (SELECT * FROM s WHERE period IS NOT NULL)
SELECT row_num, 'bh_granular_' || substr(md5(concat_ws('|', coalesce(country, 'None'), coalesce(basin, 'None'), coalesce(county, 'None'),
    coalesce(drill_for, 'None'), coalesce(location, 'None'), coalesce(trajectory, 'None'), coalesce(state_province, 'None'))), 1, 8) AS series_id,
  period, value, CASE WHEN state_province IS NOT NULL AND state_province <> '' THEN state_province ELSE country END AS region,
  'baker_hughes' AS source, 'rigs' AS unit
FROM k
