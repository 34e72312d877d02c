WITH w AS (SELECT download_id FROM rig_downloads ORDER BY fetched_at DESC, download_id DESC LIMIT 1),
s0 AS (SELECT r.*, TRY_CAST(trim(rig_count) AS DOUBLE) AS rc FROM rig_sheet_rows r JOIN w ON r.workbook_id = w.download_id),
s AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(publish_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(publish_date, '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(publish_date, '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(lpad(split_part(publish_date, '-', 1), 2, '0') || '-'
      || lpad(split_part(publish_date, '-', 2), 2, '0') || '-' || split_part(publish_date, '-', 3), '%d-%m-%Y') AS DATE) END) AS period,
  CASE WHEN rc IS NOT NULL AND isfinite(rc) THEN trunc(rc) ELSE 0 END AS value FROM s0),
k AS (SELECT * FROM s WHERE period IS NOT NULL),
rt AS (SELECT max(fetched_at) AS t FROM rig_downloads),
a AS (SELECT period, sum(CASE WHEN country = 'UNITED STATES' THEN value ELSE 0 END) AS us_total, sum(CASE WHEN country = 'UNITED STATES' AND drill_for = 'Oil' THEN value ELSE 0 END) AS us_oil, sum(CASE WHEN country = 'UNITED STATES' AND drill_for = 'Gas' THEN value ELSE 0 END) AS us_gas, sum(CASE WHEN country = 'UNITED STATES' AND trajectory = 'Horizontal' THEN value ELSE 0 END) AS us_horizontal, sum(CASE WHEN country = 'UNITED STATES' AND trajectory = 'Vertical' THEN value ELSE 0 END) AS us_vertical, sum(CASE WHEN country = 'UNITED STATES' AND trajectory = 'Directional' THEN value ELSE 0 END) AS us_directional, sum(CASE WHEN country = 'UNITED STATES' AND location = 'Land' THEN value ELSE 0 END) AS us_land, sum(CASE WHEN country = 'UNITED STATES' AND location = 'Offshore' THEN value ELSE 0 END) AS us_offshore, sum(CASE WHEN country = 'UNITED STATES' AND location = 'Inland Waters' THEN value ELSE 0 END) AS us_inland_waters, sum(CASE WHEN country = 'CANADA' THEN value ELSE 0 END) AS canada_total, sum(CASE WHEN country = 'CANADA' AND drill_for = 'Oil' THEN value ELSE 0 END) AS canada_oil, sum(CASE WHEN country = 'CANADA' AND drill_for = 'Gas' THEN value ELSE 0 END) AS canada_gas FROM k GROUP BY period),
b AS (SELECT *, us_total + canada_total AS na_total FROM a),
ba AS (SELECT period, replace(replace(lower(basin), ' ', '_'), '-', '_') AS slug, sum(value) AS total,
        sum(CASE WHEN drill_for = 'Gas' THEN value ELSE 0 END) AS gas, sum(CASE WHEN drill_for = 'Oil' THEN value ELSE 0 END) AS oil
      FROM k WHERE country = 'UNITED STATES' AND list_contains(['Permian', 'Marcellus', 'Haynesville', 'Eagle Ford', 'DJ-Niobrara', 'Bakken', 'Utica', 'Cana Woodford', 'Arkoma Woodford', 'Ardmore Woodford', 'Barnett', 'Granite Wash', 'Fayetteville', 'Mississippian', 'Williston'], basin) GROUP BY period, slug HAVING sum(value) > 0),
rollups AS (
  SELECT 'bh_rollup_' || name AS series_id, period, CAST(value AS DOUBLE) AS value,
    CASE WHEN starts_with(name, 'us_') THEN 'United States' WHEN starts_with(name, 'canada_') THEN 'Canada' ELSE 'North America' END AS region
  FROM b UNPIVOT (value FOR name IN (us_total, us_oil, us_gas, us_horizontal, us_vertical, us_directional, us_land, us_offshore,
    us_inland_waters, canada_total, canada_oil, canada_gas, na_total))
  UNION ALL SELECT 'bh_rollup_basin_' || slug, period, CAST(total AS DOUBLE), 'United States' FROM ba
  UNION ALL SELECT 'bh_rollup_basin_' || slug || '_gas', period, CAST(gas AS DOUBLE), 'United States' FROM ba
  UNION ALL SELECT 'bh_rollup_basin_' || slug || '_oil', period, CAST(oil AS DOUBLE), 'United States' FROM ba)
SELECT 'baker_hughes' AS source, 'bh_granular_' || substr(md5(concat_ws('|', coalesce(country, 'None'), coalesce(basin, 'None'),
    coalesce(county, 'None'), coalesce(drill_for, 'None'), coalesce(location, 'None'), coalesce(trajectory, 'None'),
    coalesce(state_province, 'None'))), 1, 8) AS series_id,
  concat_ws(' | ', coalesce(country, 'None'), coalesce(basin, 'None'), coalesce(drill_for, 'None'), coalesce(location, 'None'),
    coalesce(trajectory, 'None'), coalesce(state_province, 'None')) AS series_name,
  period, CAST(value AS DOUBLE) AS value, 'rigs' AS unit,
  CASE WHEN state_province IS NOT NULL AND state_province <> '' THEN state_province ELSE country END AS region, rt.t AS ingested_at
FROM k, rt
UNION ALL
SELECT 'baker_hughes', series_id, array_to_string(list_transform(string_split(replace(regexp_replace(series_id, '^bh_rollup_', ''), '_', ' '), ' '), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' '), period, value, 'rigs', region, rt.t FROM rollups, rt
