SELECT
    year_month, country_code, count(*) AS records, sum(fob_usd) AS fob_usd, sum(weight_kg) AS weight_kg,
    sum(fob_usd * coalesce(fx_rate, (SELECT avg(fx_rate) FROM silver_monthly_fx))) AS fob_brl
FROM valid_records LEFT JOIN silver_monthly_fx USING (year_month)
GROUP BY year_month, country_code
