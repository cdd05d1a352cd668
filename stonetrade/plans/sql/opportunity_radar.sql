WITH matched AS (
    SELECT
        pais AS market, country_name, mercado_bi_usd AS size_bn, crescimento_anual AS growth, risco_geopolitico AS risk,
        coalesce(fob_usd, 0) / 1e9 AS exports_bn, exports_bn / nullif(size_bn, 0) AS p
    FROM target_markets LEFT JOIN latest_year_exports ON lower(country_name) LIKE concat('%', lower(pais), '%')
)
SELECT
    * EXCLUDE (p), round(0.4 * size_bn * (1 + 0.3 * growth) * (1 - p) * (1 - 0.3 * risk), 3) AS score,
    CASE
        WHEN exports_bn = 0 THEN 'UNEXPLORED' WHEN p < 0.05 THEN 'UNDEREXPLORED' WHEN p < 0.15 THEN 'DEVELOPING'
        ELSE 'MATURE'
    END AS status
FROM matched
