WITH loaded AS (
    SELECT 'trade' AS source, batch_id, ingested_at FROM bronze_exports
    UNION ALL SELECT 'fx', batch_id, ingested_at FROM bronze_fx
    UNION ALL SELECT 'production', batch_id, ingested_at FROM bronze_production
    UNION ALL SELECT 'bulletins', batch_id, ingested_at FROM bronze_bulletins
), scans AS (
    SELECT 'all' AS mode, * FROM loaded
    UNION ALL SELECT 'latest', * FROM loaded QUALIFY batch_id = max(batch_id) OVER (PARTITION BY source)
)
SELECT
    source, mode, count(DISTINCT batch_id) AS batches, count(*) AS row_count,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM scans
GROUP BY ALL
