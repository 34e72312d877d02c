WITH r AS (SELECT *, max(ingested_at) OVER (PARTITION BY series_id, region, period) AS mi FROM gas_series WHERE dataset = 'gie_agsi'),
cur AS (SELECT series_id, region, period, max(value) AS value FROM r WHERE ingested_at = mi GROUP BY ALL), ref AS (SELECT CAST(timezone('UTC', max(ingested_at)) AS DATE) AS d FROM gas_series),
w AS (SELECT region, max(value) AS weight FROM cur WHERE region IN ('DE', 'FR', 'IT', 'NL', 'ES', 'AT', 'BE', 'CZ', 'HU', 'PL')
        AND series_id = 'gie_storage_' || lower(region) || '_gas_in_storage' GROUP BY region HAVING max(value) > 0),
wf AS (SELECT c.period, sum(c.value * w.weight) / sum(w.weight) AS fill, CAST(count(*) AS INTEGER) AS countries
       FROM cur c JOIN w ON c.region = w.region WHERE c.series_id = 'gie_storage_' || lower(c.region) || '_full_pct' GROUP BY c.period),
us AS (SELECT period, max(value) AS v FROM gas_series WHERE dataset = 'eia_storage' GROUP BY period),
usenv AS (SELECT weekofyear(period) AS wk, avg(v) AS mean FROM us, ref WHERE year(period) BETWEEN year(d) - 5 AND year(d) - 1 GROUP BY wk),
usl AS (SELECT us.period, CASE WHEN e.mean > 0 THEN (us.v - e.mean) / e.mean * 100 END AS sig FROM us
        LEFT JOIN usenv e ON weekofyear(us.period) = e.wk WHERE us.period = (SELECT max(period) FROM us)),
euenv AS (SELECT weekofyear(period) AS wk, avg(fill) AS mean FROM wf, ref WHERE year(period) BETWEEN year(d) - 5 AND year(d) - 1 GROUP BY wk),
eul AS (SELECT wf.period, wf.fill - e.mean AS sig FROM wf LEFT JOIN euenv e ON weekofyear(wf.period) = e.wk
        WHERE wf.period = (SELECT max(period) FROM wf)),
one AS (SELECT (SELECT period FROM usl) AS usp, (SELECT sig FROM usl) AS us_signal, (SELECT period FROM eul) AS eup,
          (SELECT sig FROM eul) AS eu_signal),
dv AS (SELECT coalesce(eup, usp) AS period, us_signal, eu_signal, coalesce(us_signal, 0) - coalesce(eu_signal, 0) AS spread FROM one)
SELECT period, us_signal, eu_signal,
  CASE WHEN us_signal > 3 AND eu_signal < -5 THEN 'Bullish for US LNG exports' WHEN us_signal < -3 AND eu_signal < -5 THEN 'Global gas stress'
    WHEN us_signal > 3 AND eu_signal > 5 THEN 'Slack global market' WHEN us_signal < -3 AND eu_signal > 5 THEN 'Reverse flow pressure'
    ELSE 'Neutral transatlantic balance' END AS label,
  CASE WHEN us_signal > 3 AND eu_signal < -5 THEN 'bullish' WHEN us_signal < -3 AND eu_signal < -5 THEN 'warning'
    WHEN us_signal > 3 AND eu_signal > 5 THEN 'neutral' WHEN us_signal < -3 AND eu_signal > 5 THEN 'warning' ELSE 'neutral' END AS kind
FROM dv
