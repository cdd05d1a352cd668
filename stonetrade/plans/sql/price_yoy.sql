WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY year_month) AS n FROM gold_product_prices
)
SELECT
    a.year_month, a.product, a.volume_m2, a.fob_usd, a.price,
    CASE WHEN regexp_matches(lower(a.product), 'bruto|raw|bloco') THEN 'RAW' ELSE 'PROCESSED' END AS category,
    a.price - b.price AS yoy_usd, round(100 * yoy_usd / nullif(b.price, 0), 2) AS yoy_pct
FROM numbered a LEFT JOIN numbered b ON a.product IS NOT DISTINCT FROM b.product AND b.n = a.n - 12
