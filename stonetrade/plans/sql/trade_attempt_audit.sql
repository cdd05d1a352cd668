WITH kept AS (SELECT request_id, attempt, count(*) AS n FROM trade_records GROUP BY ALL)
SELECT
    request_id, attempt, copies, outcome, CASE WHEN problem IS NULL THEN len(elements) END AS records,
    CASE WHEN problem IS NULL THEN coalesce(n, 0) END AS in_scope
FROM trade_attempts LEFT JOIN kept USING (request_id, attempt)
