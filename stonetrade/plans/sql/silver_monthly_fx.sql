SELECT strftime(data, '%Y-%m') AS year_month, avg(usd_brl) FILTER (NOT isnan(usd_brl)) AS fx_rate
FROM bronze_fx
WHERE data IS NOT NULL
GROUP BY ALL
