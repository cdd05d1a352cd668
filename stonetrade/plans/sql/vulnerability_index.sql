-- `points` is the index in hundred-thousandths, which keeps the weighted sum exact.
WITH weighted AS (
    SELECT
        *,
        5 * round(hhi_destination * 1e4) + 3 * round(hhi_product * 1e4) + 2 * round(least(seasonality, 1) * 1e4)
            AS points
    FROM vulnerability_components
    WHERE year IS NOT NULL
)
SELECT
    year, hhi_destination, hhi_product, seasonality, countries, floor((points + 5) / 10) / 1e4 AS index_value,
    CASE WHEN points >= 65000 THEN 'HIGH' WHEN points >= 35000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM weighted
