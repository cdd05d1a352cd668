WITH spellings AS (
    SELECT name, trim(regexp_replace(lower(strip_accents(name)), '[\s\pZ]+', ' ', 'g')) AS form
    FROM (SELECT pais AS name FROM target_markets UNION SELECT country_name FROM latest_year_exports)
), sold AS (
    SELECT form, count(*) AS names, sum(fob_usd) AS fob_usd
    FROM latest_year_exports JOIN spellings ON name = country_name GROUP BY form
), matched AS (
    SELECT
        m.*, coalesce(names, 0) AS names, coalesce(fob_usd, 0) / 1e9 AS exports_bn,
        exports_bn / nullif(mercado_bi_usd, 0) AS p
    FROM target_markets m JOIN spellings ON name = pais LEFT JOIN sold USING (form)
)
SELECT
    pais AS market, names, exports_bn,
    round(0.4 * mercado_bi_usd * (1 + 0.3 * crescimento_anual) * (1 - p) * (1 - 0.3 * risco_geopolitico), 3) AS score,
    CASE
        WHEN exports_bn = 0 THEN 'UNEXPLORED' WHEN p < 0.05 THEN 'UNDEREXPLORED' WHEN p < 0.15 THEN 'DEVELOPING'
        ELSE 'MATURE'
    END AS status
FROM matched
