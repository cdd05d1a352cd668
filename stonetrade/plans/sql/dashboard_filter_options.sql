WITH choices AS (
    SELECT 'year' AS field, year::VARCHAR AS choice, year AS number FROM dollar_fact
    UNION SELECT 'country_name', country_name, NULL FROM dollar_fact
    UNION SELECT 'tariff_desc', tariff_desc, NULL FROM dollar_fact
    UNION SELECT 'product', product, NULL FROM price_yoy
    UNION SELECT 'category', category, NULL FROM price_yoy
    UNION SELECT 'status', status, NULL FROM opportunity_radar
)
SELECT field, choice, row_number() OVER (PARTITION BY field ORDER BY number, choice) AS position
FROM choices
WHERE choice IS NOT NULL
