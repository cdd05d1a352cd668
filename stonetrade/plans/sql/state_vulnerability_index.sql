WITH buyers AS (
    SELECT year, state, country_name, sum(fob_usd) / sum(sum(fob_usd)) OVER (PARTITION BY year, state) AS part
    FROM dollar_fact GROUP BY year, state, country_name
), goods AS (
    SELECT year, state, sum(fob_usd) / sum(sum(fob_usd)) OVER (PARTITION BY year, state) AS part
    FROM dollar_fact GROUP BY year, state, tariff_desc
), monthly AS (
    SELECT year, state, sum(fob_usd) AS total FROM dollar_fact GROUP BY year, state, month
), d AS (
    SELECT
        year, state, round(sum(part * part), 4) AS hhi_destination, count(*) AS countries,
        first(country_name ORDER BY part DESC, country_name NULLS LAST) AS top_country, max(part) AS top_share
    FROM buyers GROUP BY year, state
), p AS (
    SELECT year, state, round(sum(part * part), 4) AS hhi_product FROM goods GROUP BY ALL
), s AS (
    SELECT year, state, round(coalesce(stddev_samp(total) / avg(total), 0), 4) AS seasonality FROM monthly GROUP BY ALL
), weighted AS (
    SELECT
        *,
        5 * round(hhi_destination * 1e4) + 3 * round(hhi_product * 1e4) + 2 * round(least(seasonality, 1) * 1e4)
            AS points
    FROM d JOIN p USING (year, state) JOIN s USING (year, state)
)
SELECT
    year, state, hhi_destination, hhi_product, seasonality, countries, floor((points + 5) / 10) / 1e4 AS index_value,
    CASE WHEN points >= 65000 THEN 'HIGH' WHEN points >= 35000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    top_country, top_share
FROM weighted
