SELECT
    filter_id, tariff_desc, sum(fob_usd) AS fob_usd,
    100 * sum(fob_usd) / sum(sum(fob_usd)) OVER (PARTITION BY filter_id) AS pct
FROM filtered_fact
WHERE tariff_desc IS NOT NULL
GROUP BY filter_id, tariff_desc
