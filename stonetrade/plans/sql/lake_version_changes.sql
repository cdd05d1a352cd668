WITH paired AS (
    SELECT
        table_name, e.figures IS NULL AS is_new, n.figures IS NULL AS is_gone,
        (e.label IS DISTINCT FROM n.label) OR list_bool_or([
            (pair[1] IS DISTINCT FROM pair[2])
                AND coalesce(abs(pair[1] - pair[2]) > 1e-9 * greatest(abs(pair[1]), abs(pair[2]), 1), true)
            FOR pair IN list_zip(e.figures, n.figures)
        ]) AS differs
    FROM published_rows n FULL JOIN published_rows__earlier e USING (table_name, row_key)
)
SELECT
    table_name, count(*) FILTER (is_new) AS inserted, count(*) FILTER (is_gone) AS deleted,
    count(*) FILTER (differs AND NOT is_new AND NOT is_gone) AS updated
FROM refresh_all_tables LEFT JOIN paired USING (table_name)
GROUP BY table_name
