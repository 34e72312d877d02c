SELECT dataset, count(*) AS row_count, min(period) AS first_period, max(period) AS latest_period FROM gas_series GROUP BY dataset
