SELECT
    year, sum(fob_usd) AS total_fob_usd, sum(fob_brl) AS total_fob_brl, sum(weight_kg) / 1000 AS total_tonnes,
    count(DISTINCT country_code) AS countries, count(DISTINCT tariff_code) AS tariff_codes
FROM gold_export_fact
GROUP BY year
