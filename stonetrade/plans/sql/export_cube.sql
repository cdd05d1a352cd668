SELECT
    grouping(year, country_name, tariff_desc, state)::INTEGER AS rolled_up, year, country_name, tariff_desc, state,
    sum(fob_usd) AS fob_usd, sum(fob_brl) AS fob_brl, sum(weight_kg) AS weight_kg,
    count(*) AS fact_rows, count(DISTINCT tariff_code) AS tariff_codes
FROM gold_export_fact
GROUP BY CUBE (year, country_name, tariff_desc, state)
HAVING count(*) > 0
