WITH arrays AS (
    SELECT response_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS elements
    FROM industry_responses WHERE http_status < 400
), listed AS (
    SELECT
        response_id, json_keys(elements[1]) AS labels,
        generate_subscripts(elements, 1) - 1 AS record_no, unnest(elements) AS r
    FROM arrays WHERE list_bool_and([coalesce(json_type(element) = 'OBJECT', false) FOR element IN elements])
), typed AS (
    SELECT response_id, record_no, [
        CASE WHEN list_contains(labels, field) AND TRY_CAST(r ->> field AS DOUBLE) % 1 = 0
            THEN TRY_CAST(r ->> field AS BIGINT) END
        FOR field IN ['ano', 'producao_ton', 'empregos_diretos', 'valor_producao_brl']
    ] AS figures
    FROM listed WHERE record_no > 0
)
SELECT
    response_id, record_no::INTEGER AS record_no, figures[1] AS ano, figures[2] AS producao_ton,
    figures[3] AS empregos_diretos, figures[4] AS valor_producao_brl, 'industry' AS source
FROM typed
