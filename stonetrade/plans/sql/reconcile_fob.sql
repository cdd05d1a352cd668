WITH totals AS (
    SELECT
        (SELECT coalesce(sum(metric_fob), 0) FROM bronze_exports WHERE isfinite(metric_fob)) AS bronze_fob,
        (SELECT coalesce(sum(fob_usd), 0) FROM dollar_fact) AS gold_fob
)
SELECT
    *, CASE WHEN bronze_fob > 0 THEN 100 * abs(bronze_fob - gold_fob) / bronze_fob END AS diff_pct,
    CASE WHEN bronze_fob <= 0 THEN 'SKIPPED' WHEN diff_pct > 1 THEN 'WARN' ELSE 'OK' END AS status
FROM totals
