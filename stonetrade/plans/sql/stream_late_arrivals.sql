SELECT
    strftime(ingested_at, '%Y-%m') AS arrival_month,
    CASE WHEN month BETWEEN 1 AND 12 THEN (year(ingested_at) - year) * 12 + month(ingested_at) - month END::INTEGER
        AS delay_months,
    count(*) AS records, coalesce(sum(metric_fob) FILTER (isfinite(metric_fob) AND metric_fob > 0), 0) AS fob_usd
FROM bronze_exports
GROUP BY ALL
