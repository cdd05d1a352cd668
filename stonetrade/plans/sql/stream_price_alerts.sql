WITH history AS (
    SELECT tariff_code, avg(price) AS mean_price, stddev_samp(price) AS std_price
    FROM valid_records WHERE ingested_at < TIMESTAMP '2025-01-01' GROUP BY ALL HAVING count(DISTINCT price) > 1
)
SELECT
    batch_id, year, month, country_code, tariff_code, state, fob_usd, weight_kg,
    (price - mean_price) / std_price AS z_score, mean_price * weight_kg AS suggested_fob
FROM valid_records JOIN history USING (tariff_code)
WHERE ingested_at >= TIMESTAMP '2025-01-01' AND abs(z_score) > 3
