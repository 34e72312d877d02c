WITH a AS (SELECT response_id, feed, regexp_extract(file_name, '(\d{4}-\d{2}(?:-\d{2})?)\.json$', 1) AS d FROM api_responses)
SELECT response_id, feed, TRY_CAST(substr(d, 1, 4) AS INTEGER) AS year, TRY_CAST(substr(d, 6, 2) AS INTEGER) AS month FROM a
