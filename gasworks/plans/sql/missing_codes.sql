WITH r AS (SELECT response_id, run_id, body FROM api_responses WHERE feed = 'eia_supply' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
found AS (SELECT r.response_id, json_extract_string(j.value, '$.process') AS process FROM r,
          json_each(CASE WHEN json_type(json_extract(r.body, '$.response.data')) = 'ARRAY' THEN json_extract(r.body, '$.response.data') END) j),
codes AS (SELECT unnest(['FPD', 'OVI', 'SAI', 'SAW', 'VC0', 'VG4']) AS code)
SELECT r.response_id, r.run_id, codes.code, CASE WHEN codes.code = 'VG4' THEN 'warning' ELSE 'error' END AS severity
FROM r CROSS JOIN codes WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.response_id = r.response_id AND f.process = codes.code)
