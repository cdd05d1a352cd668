SELECT
    'gold_annual_totals' AS table_name, year::VARCHAR AS key_1, NULL::VARCHAR AS key_2, NULL::VARCHAR AS key_3,
    total_fob_brl AS figure
FROM gold_annual_totals
UNION ALL SELECT 'gold_destination_ranking', year::VARCHAR, country_name, continent, fob_usd
FROM gold_destination_ranking
UNION ALL SELECT 'vulnerability_index', year::VARCHAR, NULL, NULL, index_value FROM vulnerability_index
UNION ALL SELECT 'opportunity_radar', market, country_name, NULL, exports_bn FROM opportunity_radar
UNION ALL SELECT 'price_yoy', year_month, product, NULL, yoy_pct FROM price_yoy
UNION ALL SELECT 'upgrading_ratio', year_month, NULL, NULL, processed_price FROM upgrading_ratio
