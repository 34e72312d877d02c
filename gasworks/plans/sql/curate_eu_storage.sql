WITH lr AS (SELECT run_id FROM api_responses WHERE feed = 'gie_agsi' ORDER BY fetched_at DESC, run_id DESC LIMIT 1),
run AS (SELECT a.* FROM api_responses a JOIN lr USING (run_id) WHERE a.feed = 'gie_agsi'),
rt AS (SELECT max(fetched_at) AS t FROM run),
p AS (SELECT *, body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AS ok FROM run),
g AS (SELECT request_key FROM p GROUP BY request_key HAVING max(CASE WHEN http_status <> 200 OR NOT ok THEN 1 ELSE 0 END) = 0),
it AS (SELECT j.value AS item FROM p JOIN g ON g.request_key IS NOT DISTINCT FROM p.request_key, json_each(coalesce(CASE WHEN json_type(json_extract(p.body, '$.response.data')) = 'ARRAY' THEN json_extract(p.body, '$.response.data') END, CASE WHEN json_type(json_extract(p.body, '$.data')) = 'ARRAY' THEN json_extract(p.body, '$.data') END)) j),
c AS (SELECT upper(trim(CASE WHEN json_extract_string(item, '$.code') IS NOT NULL AND json_extract_string(item, '$.code') <> ''
          THEN json_extract_string(item, '$.code') ELSE json_extract_string(item, '$.name') END)) AS country,
        CASE WHEN regexp_matches(json_extract_string(item, '$.gasDayStart'), '^\d{4}-\d{2}-\d{2}')
          THEN TRY_CAST(substr(json_extract_string(item, '$.gasDayStart'), 1, 10) AS DATE) END AS day, item FROM it),
m AS (SELECT country, day, unnest([{'metric': 'gas_in_storage', 'unit': 'TWh', 'v': TRY_CAST(json_extract_string(item, '$.gasInStorage') AS DOUBLE)}, {'metric': 'full_pct', 'unit': '%', 'v': TRY_CAST(json_extract_string(item, '$.full') AS DOUBLE)},
        {'metric': 'injection', 'unit': 'GWh', 'v': TRY_CAST(json_extract_string(item, '$.injection') AS DOUBLE)}, {'metric': 'withdrawal', 'unit': 'GWh', 'v': TRY_CAST(json_extract_string(item, '$.withdrawal') AS DOUBLE)}]) AS x
      FROM c WHERE country IS NOT NULL AND country <> '' AND day IS NOT NULL)
SELECT 'gie_agsi' AS source, 'gie_storage_' || lower(country) || '_' || x.metric AS series_id, country || ' ' || x.metric AS series_name,
  day AS period, x.v AS value, x.unit AS unit, country AS region, rt.t AS ingested_at
FROM m, rt WHERE x.v IS NOT NULL AND isfinite(x.v)
