SELECT country_name, sum(fob_usd) AS fob_usd
FROM dollar_fact
GROUP BY year, country_name
QUALIFY year = max(year) OVER ()
