SELECT
    year_month, avg(price) FILTER (category = 'PROCESSED') AS processed_price,
    avg(price) FILTER (category = 'RAW') AS raw_price, round(processed_price / nullif(raw_price, 0), 2) AS ratio
FROM price_yoy
GROUP BY year_month
