SELECT dataset, count(*) AS rows, min(period) AS first_period, max(period) AS latest_period,
  count(DISTINCT series_id) AS series, list_sort(list(DISTINCT region) FILTER (WHERE region IS NOT NULL)) AS regions,
  count(*) FILTER (WHERE starts_with(series_id, 'bh_rollup_')) AS rollup_rows,
  count(*) FILTER (WHERE starts_with(series_id, 'bh_granular_')) AS granular_rows,
  count(DISTINCT series_id) FILTER (WHERE starts_with(series_id, 'lng_export_') AND series_id <> 'lng_export_total'
    AND NOT starts_with(series_id, 'lng_export_region_')) AS destinations
FROM gas_series GROUP BY dataset
