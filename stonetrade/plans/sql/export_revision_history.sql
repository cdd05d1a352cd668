WITH stated AS (
    SELECT * REPLACE (round(fob_usd, 2) AS fob_usd, round(weight_kg, 2) AS weight_kg) FROM batch_figures
), changes AS (
    SELECT * FROM stated
    WINDOW in_order AS (PARTITION BY year, month, country_code, tariff_code, state ORDER BY batch_id)
    QUALIFY fob_usd IS DISTINCT FROM lag(fob_usd) OVER in_order
        OR weight_kg IS DISTINCT FROM lag(weight_kg) OVER in_order
)
SELECT
    year, month, country_code, tariff_code, state, (row_number() OVER in_turn)::INTEGER AS version, fob_usd, weight_kg,
    batch_id AS valid_from, lead(batch_id) OVER in_turn AS valid_to
FROM changes
WINDOW in_turn AS (PARTITION BY year, month, country_code, tariff_code, state ORDER BY batch_id)
