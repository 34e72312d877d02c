WITH w AS (SELECT download_id FROM rig_downloads ORDER BY fetched_at DESC, download_id DESC LIMIT 1),
s0 AS (SELECT r.*, TRY_CAST(trim(rig_count) AS DOUBLE) AS rc FROM rig_sheet_rows r JOIN w ON r.workbook_id = w.download_id),
s AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(publish_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(publish_date, '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(publish_date, '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(lpad(split_part(publish_date, '-', 1), 2, '0') || '-'
      || lpad(split_part(publish_date, '-', 2), 2, '0') || '-' || split_part(publish_date, '-', 3), '%d-%m-%Y') AS DATE) END) AS period,
  CASE WHEN rc IS NOT NULL AND isfinite(rc) THEN trunc(rc) ELSE 0 END AS value FROM s0),
k AS (SELECT * FROM s WHERE period IS NOT NULL),
a AS (SELECT period, replace(replace(lower(basin), ' ', '_'), '-', '_') AS slug, sum(value) AS total,
        sum(CASE WHEN drill_for = 'Gas' THEN value ELSE 0 END) AS gas, sum(CASE WHEN drill_for = 'Oil' THEN value ELSE 0 END) AS oil
      FROM k WHERE country = 'UNITED STATES' AND list_contains(['Permian', 'Marcellus', 'Haynesville', 'Eagle Ford', 'DJ-Niobrara', 'Bakken', 'Utica', 'Cana Woodford', 'Arkoma Woodford', 'Ardmore Woodford', 'Barnett', 'Granite Wash', 'Fayetteville', 'Mississippian', 'Williston'], basin) GROUP BY period, slug HAVING sum(value) > 0)
SELECT 'bh_rollup_basin_' || slug AS series_id, period, CAST(total AS DOUBLE) AS value FROM a
UNION ALL SELECT 'bh_rollup_basin_' || slug || '_gas', period, CAST(gas AS DOUBLE) FROM a
UNION ALL SELECT 'bh_rollup_basin_' || slug || '_oil', period, CAST(oil AS DOUBLE) FROM a
