WITH dated AS (
    SELECT * FROM dollar_fact WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
), latest AS (
    SELECT year AS this_year, month AS through_month FROM dated ORDER BY year DESC, month DESC LIMIT 1
), totals AS (
    SELECT
        country_code, through_month, sum(if(year < this_year, fob_usd, 0)) AS fob_base,
        sum(if(year = this_year, fob_usd, 0)) AS fob_target
    FROM dated JOIN latest ON year >= this_year - 1 AND month <= through_month
    WHERE country_code IS NOT NULL GROUP BY ALL
)
SELECT
    *, 100 * (fob_target - fob_base) / nullif(fob_base, 0) AS change_pct,
    CASE
        WHEN fob_base = 0 THEN 'NEW' WHEN fob_target = 0 THEN 'LOST' WHEN fob_target >= 2 * fob_base THEN 'DOUBLED'
        WHEN fob_target < fob_base THEN 'DOWN' ELSE 'UP'
    END AS movement
FROM totals
