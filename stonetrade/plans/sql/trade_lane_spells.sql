WITH active AS (
    SELECT state, country_code, tariff_code, year_month, year * 12 + month AS month_no, sum(fob_usd) AS fob_usd
    FROM dollar_fact
    WHERE state IS NOT NULL AND country_code IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY ALL
), paused AS (
    SELECT
        *, month_no - 1 - lag(month_no) OVER (PARTITION BY state, country_code, tariff_code ORDER BY month_no) AS idle
    FROM active
), spells AS (
    SELECT *, sum(if(idle = 0, 0, 1)) OVER (PARTITION BY state, country_code, tariff_code ORDER BY month_no) AS spell
    FROM paused
)
SELECT
    state, country_code, tariff_code, min(year_month) AS first_month, max(year_month) AS last_month,
    count(*)::INTEGER AS months, sum(fob_usd) AS fob_usd, nullif(max(idle), 0)::INTEGER AS idle_before,
    max(month_no) = (SELECT max(month_no) FROM active) AS ongoing
FROM spells
GROUP BY state, country_code, tariff_code, spell
