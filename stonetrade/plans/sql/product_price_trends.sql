SELECT
    product, count(*) AS months, 100 * (exp(12 * regr_slope(ln(price), month_no)) - 1) AS annual_growth_pct,
    CASE WHEN min(price) < max(price) THEN regr_r2(ln(price), month_no) END AS r_squared,
    max(year_month) AS last_month,
    exp(regr_intercept(ln(price), month_no) + regr_slope(ln(price), month_no) * (max(month_no) + 1)) AS next_price
FROM dated_prices
WHERE product IS NOT NULL AND price > 0 AND month_no IS NOT NULL
GROUP BY product
HAVING count(*) >= 12
