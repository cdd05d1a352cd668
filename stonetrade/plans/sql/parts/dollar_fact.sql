SELECT
    year, month, year_month, country_code, country_name, continent, tariff_code, tariff_desc, state,
    sum(fob_usd) AS fob_usd, sum(weight_kg) AS weight_kg
FROM silver_exports
GROUP BY ALL
