WITH checked AS (
    SELECT
        batch_id, ncm_code IS NULL AS no_code,
        NOT coalesce(isfinite(metric_fob) AND metric_fob > 0, false) AS no_value,
        NOT coalesce(isfinite(metric_kg) AND metric_kg > 0, false) AS no_weight,
        json_array(
            year, month, country_code, country_name, continent, ncm_code, ncm_desc, state, metric_fob, metric_kg
        )::VARCHAR AS fields
    FROM bronze_exports
), batches AS (
    SELECT
        batch_id, count(*) AS row_count, count(*) FILTER (no_code) AS null_code, count(*) FILTER (no_value) AS bad_fob,
        count(*) FILTER (no_weight) AS bad_weight,
        count(*) FILTER (NOT (no_code OR no_value OR no_weight)) AS valid_rows,
        count(*) - count(DISTINCT fields) AS repeated_rows, string_agg(fields ORDER BY fields) AS contents
    FROM checked GROUP BY batch_id
)
SELECT
    * EXCLUDE (contents),
    (SELECT min(batch_id) FROM batches earlier WHERE earlier.contents = b.contents AND earlier.batch_id < b.batch_id)
        AS copy_of
FROM batches b
