WITH lr AS (SELECT run_id FROM api_responses WHERE feed = 'eia_supply' ORDER BY fetched_at DESC, run_id DESC LIMIT 1),
run AS (SELECT a.* FROM api_responses a JOIN lr USING (run_id) WHERE a.feed = 'eia_supply'),
rt AS (SELECT max(fetched_at) AS t FROM run),
ok AS (SELECT response_id, body FROM run WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND (json_extract(body, '$.error') IS NULL)),
items AS (SELECT ok.response_id, j.value AS item FROM ok,
          json_each(CASE WHEN json_type(json_extract(ok.body, '$.response.data')) = 'ARRAY' THEN json_extract(ok.body, '$.response.data') END) j),
procs AS (SELECT response_id, list(json_extract_string(item, '$.process')) AS ps FROM items GROUP BY response_id),
complete AS (SELECT response_id FROM procs WHERE list_has_all(ps, ['FPD', 'OVI', 'SAI', 'SAW', 'VC0'])),
k AS (SELECT json_extract_string(item, '$.period') AS period, json_extract_string(item, '$.process') AS process,
        TRY_CAST(json_extract_string(item, '$.value') AS DOUBLE) AS val, json_extract_string(item, '$.units') AS units,
        json_extract_string(item, '$.duoarea') AS duoarea FROM items WHERE response_id IN (SELECT response_id FROM complete)),
m AS (SELECT *, CASE WHEN regexp_full_match(period, '\d{4}-\d{2}') THEN CAST(try_strptime(period || '-01', '%Y-%m-%d') AS DATE) END AS month FROM k)
SELECT 'eia' AS source, 'supply_' || lower(process) AS series_id,
  'Monthly Supply/Demand - ' || coalesce(CASE process WHEN 'FPD' THEN 'Dry Production' WHEN 'OVI' THEN 'Input Supplemental Fuels' WHEN 'SAI' THEN 'Underground Storage Injections' WHEN 'SAW' THEN 'Underground Storage Withdrawals' WHEN 'VC0' THEN 'Total Consumption' WHEN 'VG4' THEN 'Balancing Item' END, 'Unknown Process (' || process || ')') AS series_name,
  month AS period, val AS value, coalesce(units, 'MMcf') AS unit, coalesce(duoarea, 'US48') AS region, rt.t AS ingested_at
FROM m, rt WHERE month IS NOT NULL AND process IS NOT NULL AND process <> '' AND val IS NOT NULL AND isfinite(val)
