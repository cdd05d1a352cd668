WITH members AS (
    SELECT
        unnest(['country_name', 'tariff_desc', 'state', 'month']) AS dimension,
        unnest([country_name, tariff_desc, state, month::VARCHAR]) AS member, *
    FROM compared_rows
), totals AS (
    SELECT dimension, member, base_year, target_year, sum(in_base) AS fob_base, sum(in_target) AS fob_target
    FROM members GROUP BY ALL
)
SELECT
    *, fob_target - fob_base AS change_abs,
    round_even(100 * change_abs / if(fob_base = 0, 1, fob_base), 1) AS change_pct
FROM totals
