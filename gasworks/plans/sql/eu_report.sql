WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, region, period) AS mi FROM gas_series WHERE dataset = 'gie_agsi'),
cur AS (SELECT series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL), ref AS (SELECT CAST(timezone('UTC', max(ingested_at)) AS DATE) AS d FROM gas_series),
w AS (SELECT region, max(value) AS weight FROM cur WHERE region IN ('DE', 'FR', 'IT', 'NL', 'ES', 'AT', 'BE', 'CZ', 'HU', 'PL')
        AND series_id = 'gie_storage_' || lower(region) || '_gas_in_storage' GROUP BY region HAVING max(value) > 0),
wf AS (SELECT c.period, sum(c.value * w.weight) / sum(w.weight) AS fill, CAST(count(*) AS INTEGER) AS countries
       FROM cur c JOIN w ON c.region = w.region WHERE c.series_id = 'gie_storage_' || lower(c.region) || '_full_pct' GROUP BY c.period),
euenv AS (SELECT weekofyear(period) AS wk, avg(fill) AS mean FROM wf, ref WHERE year(period) BETWEEN year(d) - 5 AND year(d) - 1 GROUP BY wk),
lf AS (SELECT region, period, value, list_position(['DE', 'FR', 'IT', 'NL', 'ES', 'AT', 'BE', 'CZ', 'HU', 'PL'], region) AS o,
        max(period) OVER (PARTITION BY series_id, region) AS last FROM cur
      WHERE region IN ('DE', 'FR', 'IT', 'NL', 'ES', 'AT', 'BE', 'CZ', 'HU', 'PL') AND series_id = 'gie_storage_' || lower(region) || '_full_pct'),
lo AS (SELECT region, value, period FROM lf WHERE period = last ORDER BY value, o LIMIT 1),
hi AS (SELECT region, value, period FROM lf WHERE period = last ORDER BY value DESC, o DESC LIMIT 1),
wfx AS (SELECT *, lag(fill) OVER (ORDER BY period) AS prev, count(*) OVER () AS n FROM wf),
l AS (SELECT * FROM wfx WHERE period = (SELECT max(period) FROM wf) AND n >= 2)
SELECT l.period, l.fill, l.fill - l.prev AS change_1, e.mean AS seasonal_mean, l.fill - e.mean AS deviation,
  (SELECT region FROM lo) AS lowest, (SELECT region FROM hi) AS highest
FROM l LEFT JOIN euenv e ON weekofyear(l.period) = e.wk
