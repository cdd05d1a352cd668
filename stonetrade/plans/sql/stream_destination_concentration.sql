WITH buyers AS (
    SELECT year, country_name, sum(fob_usd) AS bought, bought / sum(sum(fob_usd)) OVER (PARTITION BY year) AS part
    FROM valid_records WHERE year IS NOT NULL GROUP BY year, country_name
)
SELECT
    year, sum(bought) AS fob_usd, count(*) AS countries, round(sum(part * part), 4) AS hhi_destination,
    first(country_name ORDER BY bought DESC, country_name NULLS LAST) AS top_country, max(part) AS top_share
FROM buyers
GROUP BY year
