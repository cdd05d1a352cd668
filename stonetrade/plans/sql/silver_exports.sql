SELECT
    year, month, year_month, country_code, country_name, continent, tariff_code, tariff_desc, state,
    repaired_fob AS fob_usd, weight_kg
FROM judged_records
