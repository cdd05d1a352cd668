WITH arrays AS (
    SELECT response_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS elements
    FROM fx_responses WHERE http_status < 400
), listed AS (
    SELECT
        response_id, generate_subscripts(elements, 1) AS record_no,
        json_extract_string(unnest(elements), '$.*') AS fields
    FROM arrays
), dated AS (
    SELECT *, CASE WHEN len(fields) = 2 AND regexp_full_match(fields[1], '\d\d?/\d\d?/\d{4}')
        THEN try_strptime(fields[1], '%d/%m/%Y')::DATE END AS data
    FROM listed
)
SELECT response_id, record_no::INTEGER AS record_no, data, TRY_CAST(fields[2] AS DOUBLE) AS usd_brl, 'fx' AS source
FROM dated
WHERE data >= DATE '2018-01-01' AND response_id NOT IN (SELECT response_id FROM dated WHERE data IS NULL)
