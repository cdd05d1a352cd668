WITH fetched AS (
    SELECT 'trade' AS source, fetched_at, http_status
    FROM (SELECT DISTINCT request_id, attempt, fetched_at, http_status FROM trade_responses)
    UNION ALL SELECT 'fx', fetched_at, http_status FROM fx_responses
    UNION ALL SELECT 'industry', fetched_at, http_status FROM industry_responses
    UNION ALL SELECT 'production', fetched_at, http_status FROM production_pages
    UNION ALL SELECT 'bulletins', fetched_at, http_status FROM bulletin_pages
), placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, fetched_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start FROM fetched
)
SELECT
    source, window_start, count(*) AS fetches, count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failures,
    failures / fetches AS failure_rate
FROM placed
GROUP BY source, window_start
