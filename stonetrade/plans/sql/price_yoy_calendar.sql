SELECT
    a.year_month, a.product, a.price, b.price AS prior_price, a.price - b.price AS yoy_usd,
    round(100 * (a.price - b.price) / nullif(b.price, 0), 2) AS yoy_pct
FROM dated_prices a
LEFT JOIN dated_prices b ON a.product IS NOT DISTINCT FROM b.product AND b.month_no = a.month_no - 12
