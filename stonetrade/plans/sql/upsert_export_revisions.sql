SELECT *
FROM batch_figures
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY year, month, country_code, tariff_code, state)
