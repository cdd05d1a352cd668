WITH states AS (
    SELECT false AS is_after, * FROM gold_export_fact__earlier
    UNION ALL SELECT true, * FROM gold_export_fact
), paired AS (
    SELECT
        year, month, year_month, country_code, country_name, continent, tariff_code, tariff_desc, state,
        any_value([fob_usd, weight_kg, fx_rate, fob_brl]) FILTER (NOT is_after) AS b,
        any_value([fob_usd, weight_kg, fx_rate, fob_brl]) FILTER (is_after) AS a
    FROM states
    GROUP BY ALL
), compared AS (
    SELECT *, [
        ['fob_usd', 'weight_kg', 'fx_rate', 'fob_brl'][i] FOR i IN [1, 2, 3, 4]
        IF (b[i] IS DISTINCT FROM a[i]) AND coalesce(abs(b[i] - a[i]) > 1e-9 * greatest(abs(b[i]), abs(a[i]), 1), true)
    ] AS moved
    FROM paired
)
SELECT
    * EXCLUDE (b, a, moved),
    CASE WHEN b IS NULL THEN 'INSERTED' WHEN a IS NULL THEN 'DELETED' ELSE 'UPDATED' END AS change,
    CASE WHEN change = 'UPDATED' THEN array_to_string(moved, ',') END AS changed_columns,
    b[1] AS fob_usd_before, a[1] AS fob_usd_after, b[2] AS weight_kg_before, a[2] AS weight_kg_after,
    b[3] AS fx_rate_before, a[3] AS fx_rate_after, b[4] AS fob_brl_before, a[4] AS fob_brl_after
FROM compared
WHERE len(moved) > 0
