WITH loaded AS (
    SELECT year::INTEGER AS year, count(*) AS records, coalesce(sum(metric_fob) FILTER (isfinite(metric_fob)), 0) AS fob
    FROM bronze_exports GROUP BY ALL
), kept AS (
    SELECT
        year, count(*) AS records, count(*) FILTER (is_repaired) AS repaired, sum(fob_usd) AS fob,
        sum(repaired_fob - fob_usd) AS change, sum(repaired_fob) AS gold
    FROM judged_records GROUP BY year
)
SELECT
    loaded.year, loaded.records AS bronze_rows, loaded.records - coalesce(kept.records, 0) AS rejected_rows,
    coalesce(repaired, 0) AS repaired_rows, loaded.fob AS bronze_fob,
    loaded.fob - coalesce(kept.fob, 0) AS rejected_fob,
    coalesce(change, 0) AS repair_change, coalesce(gold, 0) AS gold_fob
FROM loaded LEFT JOIN kept ON loaded.year IS NOT DISTINCT FROM kept.year
