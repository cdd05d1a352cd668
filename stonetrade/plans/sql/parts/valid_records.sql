SELECT
    batch_id, ingested_at, year::INTEGER AS year, month::INTEGER AS month,
    printf('%d-%02d', year, month) AS year_month,
    country_code, country_name, continent, ncm_code AS tariff_code, ncm_desc AS tariff_desc, state,
    metric_fob AS fob_usd, metric_kg AS weight_kg, metric_fob / metric_kg AS price
FROM bronze_exports
WHERE ncm_code IS NOT NULL
    AND isfinite(metric_fob) AND metric_fob > 0
    AND isfinite(metric_kg) AND metric_kg > 0
