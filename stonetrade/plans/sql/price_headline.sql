WITH spans AS (
    SELECT filter_id, min(year_month) AS first_month, max(year_month) AS last_month FROM filtered_prices GROUP BY ALL
), ends AS (
    SELECT
        filter_id, first_month, last_month, avg(price) FILTER (year_month = first_month) AS first_price,
        avg(price) FILTER (year_month = last_month) AS last_price
    FROM filtered_prices JOIN spans USING (filter_id) GROUP BY ALL
)
SELECT
    *, if(first_price = 0, 0, 100 * (last_price - first_price) / nullif(first_price, 0)) AS change_pct,
    (SELECT ratio FROM upgrading_ratio ORDER BY year_month DESC LIMIT 1) AS latest_ratio
FROM ends
