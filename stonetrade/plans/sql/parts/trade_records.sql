WITH listed AS (
    SELECT request_id, attempt, outcome, generate_subscripts(elements, 1) AS record_no, unnest(elements) AS r
    FROM trade_attempts WHERE problem IS NULL
), typed AS (
    SELECT
        outcome, request_id, record_no::INTEGER AS record_no, attempt,
        TRY_CAST(r ->> 'year' AS BIGINT) AS year, TRY_CAST(r ->> 'month' AS BIGINT) AS month,
        r ->> 'countryCode' AS country_code, r ->> 'countryName' AS country_name, r ->> 'continent' AS continent,
        r ->> 'ncmCode' AS ncm_code, r ->> 'ncmDesc' AS ncm_desc, r ->> 'state' AS state,
        TRY_CAST(r ->> 'metricFOB' AS DOUBLE) AS metric_fob, TRY_CAST(r ->> 'metricKG' AS DOUBLE) AS metric_kg
    FROM listed
)
SELECT * FROM typed WHERE regexp_matches(ncm_code, '^(6801|6802|6803|6804|6809|6810)') AND year BETWEEN 2018 AND 2025
