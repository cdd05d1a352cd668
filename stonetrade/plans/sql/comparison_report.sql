SELECT
    dimension, member,
    row_number() OVER (PARTITION BY dimension ORDER BY fob_target DESC, member NULLS LAST) AS position,
    printf('US$ %.1fM', round_even(fob_base / 1e5, 0) / 10) AS base_text,
    printf('US$ %.1fM', round_even(fob_target / 1e5, 0) / 10) AS target_text,
    printf('%s%.1f%%', if(change_abs < 0, '-', '+'), abs(change_pct)) AS change_pct_text,
    printf('US$ %s%.1fM', if(change_abs < 0, '-', '+'), round_even(abs(change_abs) / 1e5, 0) / 10) AS change_abs_text
FROM compare_years
