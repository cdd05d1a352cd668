WITH buyers AS (
    SELECT year, country_name, sum(fob_usd) / sum(sum(fob_usd)) OVER (PARTITION BY year) AS part
    FROM dollar_fact GROUP BY year, country_name
), goods AS (
    SELECT year, sum(fob_usd) / sum(sum(fob_usd)) OVER (PARTITION BY year) AS part
    FROM dollar_fact GROUP BY year, tariff_desc
), monthly AS (
    SELECT year, sum(fob_usd) AS total FROM dollar_fact GROUP BY year, month
), d AS (
    SELECT
        year, round(sum(part * part), 4) AS hhi_destination, count(*) AS countries,
        first(country_name ORDER BY part DESC, country_name NULLS LAST) AS top_country, max(part) AS top_share
    FROM buyers GROUP BY year
), p AS (
    SELECT year, round(sum(part * part), 4) AS hhi_product FROM goods GROUP BY year
), s AS (
    SELECT year, round(coalesce(stddev_samp(total) / avg(total), 0), 4) AS seasonality FROM monthly GROUP BY year
)
SELECT d.year, hhi_destination, hhi_product, seasonality, countries, top_country, top_share
FROM d JOIN p ON d.year IS NOT DISTINCT FROM p.year JOIN s ON d.year IS NOT DISTINCT FROM s.year
