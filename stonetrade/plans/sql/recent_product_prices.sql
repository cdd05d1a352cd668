SELECT row_number() OVER (ORDER BY year_month DESC, product NULLS LAST) AS position, year_month, product, price
FROM gold_product_prices
WHERE volume_m2 > 0
QUALIFY position <= 20
