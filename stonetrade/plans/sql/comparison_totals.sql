SELECT
    base_year, target_year, sum(in_base) AS total_base, sum(in_target) AS total_target,
    total_target - total_base AS change_abs, if(total_base > 0, 100 * change_abs / total_base, 0) AS change_pct
FROM compared_rows
GROUP BY base_year, target_year
