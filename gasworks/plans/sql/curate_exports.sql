WITH lr AS (SELECT run_id FROM api_responses WHERE feed = 'eia_lng' ORDER BY fetched_at DESC, run_id DESC LIMIT 1),
run AS (SELECT a.* FROM api_responses a JOIN lr USING (run_id) WHERE a.feed = 'eia_lng'),
rt AS (SELECT max(fetched_at) AS t FROM run),
ok AS (SELECT response_id, coalesce(CASE WHEN json_type(json_extract(body, '$.response.data')) = 'ARRAY' THEN json_extract(body, '$.response.data') END, CASE WHEN json_type(json_extract(body, '$.data')) = 'ARRAY' THEN json_extract(body, '$.data') END) AS items FROM run WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND (json_extract(body, '$.error') IS NULL)),
it AS (SELECT json_extract_string(j.value, '$.period') AS period, json_extract_string(j.value, '$.duoarea') AS duoarea,
         json_extract_string(j.value, '$."area-name"') AS area, TRY_CAST(json_extract_string(j.value, '$.value') AS DOUBLE) AS val,
         json_extract_string(j.value, '$.units') AS units FROM ok, json_each(ok.items) j),
c AS (SELECT *, upper(trim(coalesce(area, ''))) AS raw,
        CASE WHEN regexp_full_match(period, '\d{4}-\d{2}') THEN CAST(try_strptime(period || '-01', '%Y-%m-%d') AS DATE) END AS p FROM it),
k AS (SELECT p AS period, CASE raw WHEN 'UK' THEN 'GBR' WHEN 'R1' THEN 'GBR' WHEN 'S48' THEN 'USA' ELSE raw END AS code, val / 1000 AS bcf FROM c
      WHERE contains(upper(coalesce(units, '')), 'MCF') AND NOT contains(upper(coalesce(units, '')), '$')
        AND coalesce(duoarea, '') <> 'NUS-Z00' AND coalesce(area, '') NOT IN ('U.S.', 'US')
        AND p IS NOT NULL AND val IS NOT NULL AND isfinite(val) AND val >= 0),
k2 AS (SELECT *, CASE WHEN code IN ('NLD', 'GBR', 'FRA', 'ESP', 'ITA', 'BEL', 'DEU', 'PRT', 'POL', 'GRC', 'TUR', 'FIN', 'LTU', 'HRV', 'SVN', 'AUT', 'HUN', 'CZE', 'DNK', 'SWE', 'NOR', 'ISL', 'IRL', 'MLT', 'CYP', 'SVK', 'BGR', 'ROU') THEN 'Europe' WHEN code IN ('JPN', 'KOR', 'CHN', 'IND', 'TWN', 'THA', 'PAK', 'BGD', 'MYS', 'SGP', 'PHL', 'VNM', 'IDN') THEN 'Asia' WHEN code IN ('BRA', 'CHL', 'ARG', 'COL', 'DOM', 'MEX', 'JAM', 'PAN', 'TTO', 'CRI', 'GTM', 'HND', 'SLV', 'ECU', 'PER', 'VEN', 'BOL') THEN 'LatAm'
         ELSE 'Other' END AS rg FROM k WHERE code <> ''),
lm AS (SELECT max(period) AS m FROM k2),
act AS (SELECT DISTINCT code FROM k2, lm WHERE period >= CAST(m - INTERVAL 24 MONTH AS DATE) AND bcf > 0)
SELECT 'lng_export_' || lower(code) AS series_id, period, round(bcf, 4) AS value, code AS region FROM k2 WHERE code IN (SELECT code FROM act)
UNION ALL SELECT 'lng_export_total', period, round(sum(bcf), 4), 'ALL' FROM k2 GROUP BY period
UNION ALL SELECT 'lng_export_region_' || lower(rg), period, round(sum(bcf), 4), rg FROM k2 GROUP BY period, rg
