SELECT
    filter_id, state, sum(fob_usd) AS fob_usd,
    row_number() OVER (PARTITION BY filter_id ORDER BY sum(fob_usd) DESC, state) AS rank
FROM filtered_fact
WHERE state IS NOT NULL
GROUP BY filter_id, state
