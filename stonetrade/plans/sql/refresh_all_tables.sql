SELECT 'silver_exports' AS table_name, count(*) AS row_count, sum(fob_usd) AS fob_usd FROM silver_exports
UNION ALL SELECT 'silver_monthly_fx', count(*), NULL FROM silver_monthly_fx
UNION ALL SELECT 'silver_mineral_production', count(*), NULL FROM silver_mineral_production
UNION ALL SELECT 'silver_bulletins', count(*), sum(fob_usd) FROM silver_bulletins
UNION ALL SELECT 'gold_export_fact', count(*), sum(fob_usd) FROM gold_export_fact
UNION ALL SELECT 'gold_annual_totals', count(*), sum(total_fob_usd) FROM gold_annual_totals
UNION ALL SELECT 'gold_destination_ranking', count(*), sum(fob_usd) FROM gold_destination_ranking
UNION ALL SELECT 'gold_product_prices', count(*), sum(fob_usd) FROM gold_product_prices
UNION ALL SELECT 'hhi_destination', count(*), NULL FROM vulnerability_components
UNION ALL SELECT 'hhi_product', count(*), NULL FROM vulnerability_components
UNION ALL SELECT 'seasonality', count(*), NULL FROM vulnerability_components
UNION ALL SELECT 'vulnerability_index', count(*), NULL FROM vulnerability_index
UNION ALL SELECT 'latest_year_exports', count(*), sum(fob_usd) FROM latest_year_exports
UNION ALL SELECT 'opportunity_radar', count(*), NULL FROM opportunity_radar
UNION ALL SELECT 'price_yoy', count(*), sum(fob_usd) FROM price_yoy
UNION ALL SELECT 'upgrading_ratio', count(*), NULL FROM upgrading_ratio
UNION ALL SELECT 'reconcile_fob', count(*), NULL FROM reconcile_fob
