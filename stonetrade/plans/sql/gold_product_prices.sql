SELECT
    year_month, product, sum(volume_m2) AS volume_m2, sum(fob_usd) AS fob_usd,
    sum(fob_usd) / nullif(sum(volume_m2), 0) AS price
FROM silver_bulletins
GROUP BY ALL
