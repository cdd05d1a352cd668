WITH parsed AS (
    SELECT request_id, attempt, http_status, count(*) AS copies, CASE WHEN json_valid(body) THEN body END::JSON AS doc
    FROM trade_responses GROUP BY request_id, attempt, http_status, body
), screened AS (
    SELECT
        request_id, attempt, copies, json_extract(doc, '$.data.list[*]') AS elements,
        CASE
            WHEN http_status IS NULL THEN 'NO_RESPONSE'
            WHEN http_status >= 400 THEN 'HTTP_ERROR'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'BAD_JSON'
            WHEN len(elements) = 0 THEN 'NO_RECORDS'
            WHEN list_count(json_extract_string(doc, '$.data.list[*].ncmCode')) = 0 THEN 'NO_CODES'
        END AS problem
    FROM parsed
)
SELECT
    *,
    coalesce(
        problem,
        if(attempt = min(attempt) FILTER (problem IS NULL) OVER (PARTITION BY request_id), 'CHOSEN', 'UNUSED')
    ) AS outcome
FROM screened
