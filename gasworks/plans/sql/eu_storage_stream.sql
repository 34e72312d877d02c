WITH p AS (SELECT *, body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AS ok FROM api_responses WHERE feed = 'gie_agsi'),
g AS (SELECT run_id, request_key, max(CASE WHEN http_status <> 200 OR NOT ok THEN 1 ELSE 0 END) AS bad,
        max(TRY_CAST(json_extract_string(body, '$.last_page') AS INTEGER)) FILTER (WHERE ok) AS lp FROM p GROUP BY run_id, request_key),
pg AS (SELECT p.run_id, p.request_key, count(DISTINCT p.page) FILTER (WHERE p.page BETWEEN 1 AND g.lp) AS seen FROM p
       JOIN g ON g.run_id = p.run_id AND g.request_key IS NOT DISTINCT FROM p.request_key GROUP BY p.run_id, p.request_key),
good AS (SELECT g.run_id, g.request_key, g.lp FROM g JOIN pg ON pg.run_id = g.run_id AND pg.request_key IS NOT DISTINCT FROM g.request_key
         WHERE g.bad = 0 AND pg.seen >= g.lp),
it AS (SELECT p.run_id, p.fetched_at, j.value AS item FROM p
       JOIN good ON good.run_id = p.run_id AND good.request_key IS NOT DISTINCT FROM p.request_key AND p.page <= good.lp,
       json_each(coalesce(CASE WHEN json_type(json_extract(p.body, '$.response.data')) = 'ARRAY' THEN json_extract(p.body, '$.response.data') END, CASE WHEN json_type(json_extract(p.body, '$.data')) = 'ARRAY' THEN json_extract(p.body, '$.data') END)) j),
c AS (SELECT run_id, fetched_at, upper(trim(CASE WHEN json_extract_string(item, '$.code') IS NOT NULL AND json_extract_string(item, '$.code') <> ''
          THEN json_extract_string(item, '$.code') ELSE json_extract_string(item, '$.name') END)) AS country,
        CASE WHEN regexp_matches(json_extract_string(item, '$.gasDayStart'), '^\d{4}-\d{2}-\d{2}')
          THEN TRY_CAST(substr(json_extract_string(item, '$.gasDayStart'), 1, 10) AS DATE) END AS day, item FROM it),
m AS (SELECT run_id, fetched_at, country, day, unnest([{'metric': 'gas_in_storage', 'unit': 'TWh', 'v': TRY_CAST(json_extract_string(item, '$.gasInStorage') AS DOUBLE)}, {'metric': 'full_pct', 'unit': '%', 'v': TRY_CAST(json_extract_string(item, '$.full') AS DOUBLE)},
        {'metric': 'injection', 'unit': 'GWh', 'v': TRY_CAST(json_extract_string(item, '$.injection') AS DOUBLE)}, {'metric': 'withdrawal', 'unit': 'GWh', 'v': TRY_CAST(json_extract_string(item, '$.withdrawal') AS DOUBLE)}]) AS x
      FROM c WHERE country IS NOT NULL AND country <> '' AND day IS NOT NULL)
SELECT run_id, 'gie_storage_' || lower(country) || '_' || x.metric AS series_id, day AS period, x.v AS value, x.unit AS unit,
  country AS region, fetched_at AS ingested_at
FROM m WHERE x.v IS NOT NULL AND isfinite(x.v)
