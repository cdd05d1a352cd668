WITH leaders AS (SELECT * FROM gold_destination_ranking WHERE rank <= 12 AND year = (SELECT max(year) FROM dollar_fact))
SELECT 'country' AS node, continent, country_name, fob_usd, pct_total FROM leaders
UNION ALL
SELECT 'continent', continent, NULL, sum(fob_usd), sum(pct_total * fob_usd) / sum(fob_usd)
FROM leaders
GROUP BY continent
