WITH p AS (SELECT response_id, run_id, feed, fetched_at, nullif(regexp_extract(file_name, '(\d{4}-\d{2}(?:-\d{2})?)\.json$', 1), '') AS sd,
        CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN coalesce(CASE WHEN json_type(json_extract(body, '$.response.data')) = 'ARRAY' THEN json_extract(body, '$.response.data') END, CASE WHEN json_type(json_extract(body, '$.data')) = 'ARRAY' THEN json_extract(body, '$.data') END) END AS items FROM api_responses),
it AS (SELECT p.response_id, json_extract_string(j.value, '$.period') AS period FROM p, json_each(p.items) j),
pi AS (SELECT response_id, count(*) AS n, max(period) AS lp FROM it GROUP BY response_id),
runs AS (SELECT p.run_id, p.feed, max(p.fetched_at) AS fa, max(p.sd) AS sd, count(*) AS responses,
           CAST(coalesce(sum(pi.n), 0) AS BIGINT) AS row_count, max(pi.lp) AS latest_period
         FROM p LEFT JOIN pi ON pi.response_id = p.response_id GROUP BY p.run_id, p.feed),
k AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY sd DESC NULLS LAST, fa DESC, run_id DESC) AS rn FROM runs)
SELECT feed, run_id, sd AS snapshot_date, responses, row_count AS rows FROM k WHERE rn = 1
