WITH p AS (SELECT *, body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AS ok FROM api_responses WHERE feed = 'gie_agsi'),
g AS (SELECT run_id, request_key, max(CASE WHEN http_status <> 200 OR NOT ok THEN 1 ELSE 0 END) AS bad,
        max(TRY_CAST(json_extract_string(body, '$.last_page') AS INTEGER)) FILTER (WHERE ok) AS lp FROM p GROUP BY run_id, request_key),
pg AS (SELECT p.run_id, p.request_key, count(DISTINCT p.page) FILTER (WHERE p.page BETWEEN 1 AND g.lp) AS seen FROM p
       JOIN g ON g.run_id = p.run_id AND g.request_key IS NOT DISTINCT FROM p.request_key GROUP BY p.run_id, p.request_key),
good AS (SELECT g.run_id, g.request_key, g.lp FROM g JOIN pg ON pg.run_id = g.run_id AND pg.request_key IS NOT DISTINCT FROM g.request_key
         WHERE g.bad = 0 AND pg.seen >= g.lp)
SELECT p.run_id, p.request_key, p.page, CAST(j.key AS INTEGER) AS ordinal, json_extract_string(j.value, '$.code') AS code,
  json_extract_string(j.value, '$.name') AS name, json_extract_string(j.value, '$.gasDayStart') AS gas_day,
  json_extract_string(j.value, '$.gasInStorage') AS gas_in_storage, json_extract_string(j.value, '$.injection') AS injection,
  json_extract_string(j.value, '$.withdrawal') AS withdrawal, json_extract_string(j.value, '$.full') AS full
FROM p JOIN good ON good.run_id = p.run_id AND good.request_key IS NOT DISTINCT FROM p.request_key AND p.page <= good.lp,
  json_each(coalesce(CASE WHEN json_type(json_extract(p.body, '$.response.data')) = 'ARRAY' THEN json_extract(p.body, '$.response.data') END, CASE WHEN json_type(json_extract(p.body, '$.data')) = 'ARRAY' THEN json_extract(p.body, '$.data') END)) j
