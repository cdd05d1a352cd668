WITH earlier AS (
    SELECT DISTINCT
        json_array(year, month, country_code, country_name, continent, tariff_code, tariff_desc, state) AS keys
    FROM valid_records
    WHERE batch_id < (SELECT max(batch_id) FROM bronze_exports)
)
SELECT f.*, keys IS NULL AS is_new
FROM gold_export_fact f
LEFT JOIN earlier
    ON keys = json_array(year, month, country_code, country_name, continent, tariff_code, tariff_desc, state)
