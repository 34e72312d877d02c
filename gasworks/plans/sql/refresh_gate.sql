WITH RECURSIVE p AS (SELECT response_id, run_id, feed, fetched_at, nullif(regexp_extract(file_name, '(\d{4}-\d{2}(?:-\d{2})?)\.json$', 1), '') AS sd,
        CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN coalesce(CASE WHEN json_type(json_extract(body, '$.response.data')) = 'ARRAY' THEN json_extract(body, '$.response.data') END, CASE WHEN json_type(json_extract(body, '$.data')) = 'ARRAY' THEN json_extract(body, '$.data') END) END AS items FROM api_responses),
it AS (SELECT p.response_id, coalesce(json_extract_string(j.value, '$.period'), json_extract_string(j.value, '$.gasDayStart')) AS period FROM p, json_each(p.items) j),
pi AS (SELECT response_id, count(*) AS n, max(period) AS lp FROM it GROUP BY response_id),
runs AS (SELECT p.run_id, p.feed, max(p.fetched_at) AS fa, max(p.sd) AS sd, count(*) AS responses,
           CAST(coalesce(sum(pi.n), 0) AS BIGINT) AS row_count, max(pi.lp) AS latest_period
         FROM p LEFT JOIN pi ON pi.response_id = p.response_id GROUP BY p.run_id, p.feed),
o AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY fa, run_id) AS rn FROM runs),
f AS (SELECT feed, rn, run_id, 'load' AS decision, latest_period AS sp, row_count AS sc FROM o WHERE rn = 1
  UNION ALL
  SELECT o.feed, o.rn, o.run_id, CASE WHEN (f.sp IS NOT DISTINCT FROM o.latest_period) AND coalesce(CASE o.feed WHEN 'eia_supply' THEN true WHEN 'eia_storage' THEN f.sc >= 500
      WHEN 'eia_lng' THEN f.sc >= 300 WHEN 'gie_agsi' THEN abs(o.row_count - f.sc) <= 10 ELSE false END, false) THEN 'skip' ELSE 'load' END,
    CASE WHEN (f.sp IS NOT DISTINCT FROM o.latest_period) AND coalesce(CASE o.feed WHEN 'eia_supply' THEN true WHEN 'eia_storage' THEN f.sc >= 500
      WHEN 'eia_lng' THEN f.sc >= 300 WHEN 'gie_agsi' THEN abs(o.row_count - f.sc) <= 10 ELSE false END, false) THEN f.sp ELSE o.latest_period END, CASE WHEN (f.sp IS NOT DISTINCT FROM o.latest_period) AND coalesce(CASE o.feed WHEN 'eia_supply' THEN true WHEN 'eia_storage' THEN f.sc >= 500
      WHEN 'eia_lng' THEN f.sc >= 300 WHEN 'gie_agsi' THEN abs(o.row_count - f.sc) <= 10 ELSE false END, false) THEN f.sc ELSE o.row_count END
  FROM f JOIN o ON o.feed = f.feed AND o.rn = f.rn + 1)
SELECT f.run_id, f.feed, runs.latest_period, runs.row_count, f.decision FROM f JOIN runs ON runs.run_id = f.run_id AND runs.feed = f.feed
