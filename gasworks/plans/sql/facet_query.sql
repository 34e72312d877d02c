WITH lr AS (SELECT run_id FROM api_responses WHERE feed = 'eia_supply' ORDER BY fetched_at DESC, run_id DESC LIMIT 1),
r AS (SELECT a.response_id, coalesce(CASE WHEN json_type(json_extract(a.body, '$.response.data')) = 'ARRAY' THEN json_extract(a.body, '$.response.data') END, CASE WHEN json_type(json_extract(a.body, '$.data')) = 'ARRAY' THEN json_extract(a.body, '$.data') END) AS items FROM api_responses a JOIN lr USING (run_id)
      WHERE a.feed = 'eia_supply' AND a.body IS NOT NULL AND json_valid(a.body) AND json_type(a.body) = 'OBJECT' AND (json_extract(a.body, '$.error') IS NULL)),
it AS (SELECT r.response_id, CAST(j.key AS INTEGER) AS ordinal, json_extract_string(j.value, '$.period') AS period,
         json_extract_string(j.value, '$.process') AS process, json_extract_string(j.value, '$.value') AS value FROM r, json_each(r.items) j)
SELECT response_id, ordinal, period, value FROM it WHERE process IN ('FPD', 'VC0') AND period >= '2020-01' AND period <= '2025-12'
ORDER BY period DESC, response_id, ordinal LIMIT 100 OFFSET 5
