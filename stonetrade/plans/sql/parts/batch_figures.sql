SELECT
    year, month, country_code, tariff_code, state, batch_id,
    count(*) AS records, sum(fob_usd) AS fob_usd, sum(weight_kg) AS weight_kg
FROM valid_records
GROUP BY ALL
