SELECT period, max(value) AS total FROM gas_series WHERE dataset = 'eia_storage' GROUP BY period
