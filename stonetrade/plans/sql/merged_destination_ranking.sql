WITH codes AS (
    SELECT DISTINCT country_code, group_code, group_name FROM country_alias_groups
), names AS (
    SELECT DISTINCT country_name, group_code, group_name FROM country_alias_groups
), buyers AS (
    SELECT
        year, coalesce(codes.group_code, names.group_code, country_code) AS group_code,
        coalesce(codes.group_name, names.group_name, country_name) AS group_name, sum(fob_usd) AS fob_usd
    FROM dollar_fact LEFT JOIN codes USING (country_code) LEFT JOIN names USING (country_name)
    GROUP BY ALL
)
SELECT
    *, round(100 * fob_usd / sum(fob_usd) OVER (PARTITION BY year), 2) AS pct_total,
    row_number() OVER (PARTITION BY year ORDER BY fob_usd DESC, group_code NULLS LAST, group_name NULLS LAST) AS rank
FROM buyers
