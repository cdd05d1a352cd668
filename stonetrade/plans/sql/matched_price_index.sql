WITH priced AS (
    SELECT * FROM dated_prices WHERE product IS NOT NULL AND price > 0 AND month_no IS NOT NULL
), links AS (
    SELECT a.category, a.year_month, count(b.price) AS matched, coalesce(geomean(a.price / b.price), 1) AS link
    FROM priced a LEFT JOIN priced b ON a.product = b.product AND b.month_no = a.month_no - 1
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY year_month) AS price_index FROM links
