SELECT
    row_number() OVER (PARTITION BY dimension ORDER BY change_pct, member NULLS LAST) AS rank,
    dimension, member, fob_base, fob_target, change_abs, change_pct
FROM compare_years
QUALIFY rank <= 15
