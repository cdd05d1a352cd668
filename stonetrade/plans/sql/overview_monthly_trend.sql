SELECT filter_id, year, month, year_month, sum(fob_usd) AS fob_usd
FROM filtered_fact
WHERE year_month IS NOT NULL
GROUP BY ALL
