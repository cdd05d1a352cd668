WITH sales AS (
    SELECT tariff_code, year_month, year * 12 + month AS month_no, country_name, sum(fob_usd) AS fob_usd
    FROM dollar_fact WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
), ends AS (
    SELECT DISTINCT tariff_code, year_month, month_no FROM sales
), buyers AS (
    SELECT
        e.tariff_code, e.year_month, sum(fob_usd) AS bought,
        bought / sum(sum(fob_usd)) OVER (PARTITION BY e.tariff_code, e.year_month) AS part
    FROM ends e JOIN sales s ON s.tariff_code = e.tariff_code AND s.month_no BETWEEN e.month_no - 11 AND e.month_no
    GROUP BY e.tariff_code, e.year_month, country_name
)
SELECT
    tariff_code, year_month, sum(bought) AS fob_usd, count(*) AS countries,
    sum(part * part) AS hhi, max(part) AS top_share
FROM buyers
GROUP BY ALL
