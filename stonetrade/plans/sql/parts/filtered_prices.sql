SELECT filter_id, p.*
FROM dashboard_filters JOIN price_yoy p
    ON (products IS NULL OR list_contains(products, product))
    AND (categories IS NULL OR list_contains(categories, category))
WHERE product IS NOT NULL
