SELECT
    filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY sum(fob_usd) DESC, country_name) AS rank,
    country_name, sum(fob_usd) AS fob_usd
FROM filtered_fact
WHERE country_name IS NOT NULL
GROUP BY filter_id, country_name
QUALIFY rank <= 10
