WITH destinations AS (SELECT year, country_name, continent, sum(fob_usd) AS fob_usd FROM dollar_fact GROUP BY ALL)
SELECT
    *, round(100 * fob_usd / sum(fob_usd) OVER (PARTITION BY year), 2) AS pct_total,
    row_number() OVER (PARTITION BY year ORDER BY fob_usd DESC, country_name NULLS LAST, continent NULLS LAST) AS rank
FROM destinations
