-- Every row of every published table in one shape. A record's key is all its values and its number among its copies.
WITH records AS (
    SELECT 'silver_exports' AS table_name, json_array(
        year, month, country_code, country_name, continent, tariff_code, tariff_desc, state,
        printf('%.10e', fob_usd), weight_kg
    ) AS record
    FROM silver_exports
    UNION ALL SELECT 'silver_bulletins', json_array(year_month, product, fob_usd, volume_m2, printed_price)
    FROM silver_bulletins
)
SELECT
    table_name, json_array(record, row_number() OVER (PARTITION BY table_name, record)) AS row_key,
    []::DOUBLE[] AS figures, NULL::VARCHAR AS label
FROM records
UNION ALL SELECT 'silver_monthly_fx', json_array(year_month), [fx_rate], NULL FROM silver_monthly_fx
UNION ALL SELECT
    'silver_mineral_production', json_array(year, substance), [production_tonnes, value_brl, mean_price_per_tonne], NULL
FROM silver_mineral_production
UNION ALL SELECT
    'gold_export_fact', json_array(year, month, country_code, country_name, continent, tariff_code, tariff_desc, state),
    [fob_usd, weight_kg, fx_rate, fob_brl], NULL
FROM gold_export_fact
UNION ALL SELECT
    'gold_annual_totals', json_array(year), [total_fob_usd, total_fob_brl, total_tonnes, countries, tariff_codes], NULL
FROM gold_annual_totals
UNION ALL SELECT 'gold_destination_ranking', json_array(year, country_name, continent), [fob_usd, pct_total, rank], NULL
FROM gold_destination_ranking
UNION ALL SELECT 'hhi_destination', json_array(year), [hhi_destination, countries], NULL FROM vulnerability_components
UNION ALL SELECT 'hhi_product', json_array(year), [hhi_product], NULL FROM vulnerability_components
UNION ALL SELECT 'seasonality', json_array(year), [seasonality], NULL FROM vulnerability_components
UNION ALL SELECT
    'vulnerability_index', json_array(year), [hhi_destination, hhi_product, seasonality, countries, index_value],
    risk_level
FROM vulnerability_index
UNION ALL SELECT 'latest_year_exports', json_array(country_name), [fob_usd], NULL FROM latest_year_exports
UNION ALL SELECT
    'opportunity_radar', json_array(market, country_name), [size_bn, growth, risk, exports_bn, score], status
FROM opportunity_radar
UNION ALL SELECT 'reconcile_fob', json_array(), [bronze_fob, gold_fob, diff_pct], status FROM reconcile_fob
UNION ALL SELECT 'gold_product_prices', json_array(year_month, product), [volume_m2, fob_usd, price], NULL
FROM gold_product_prices
UNION ALL SELECT 'price_yoy', json_array(year_month, product), [volume_m2, fob_usd, price, yoy_usd, yoy_pct], category
FROM price_yoy
UNION ALL SELECT 'upgrading_ratio', json_array(year_month), [processed_price, raw_price, ratio], NULL
FROM upgrading_ratio
