SELECT rank, year, country_name, continent, fob_usd, pct_total, 100 * fob_usd / sum(fob_usd) OVER () AS pct_of_top
FROM gold_destination_ranking
WHERE rank <= 8 AND year = (SELECT max(year) FROM dollar_fact)
