WITH all_years AS (
    SELECT year FROM gold_annual_totals
    UNION SELECT year FROM silver_mineral_production
    UNION SELECT ano::INTEGER FROM ingest_industry
), figures AS (
    SELECT
        y.year, total_tonnes AS export_tonnes, total_fob_brl AS export_brl,
        (SELECT sum(production_tonnes) FROM silver_mineral_production m WHERE m.year = y.year) AS mined_tonnes,
        (SELECT sum(empregos_diretos)::BIGINT FROM ingest_industry WHERE ano = y.year) AS jobs,
        (
            SELECT sum(fob_usd) / nullif(sum(volume_m2), 0) FROM gold_product_prices
            WHERE price IS NOT NULL AND left(year_month, 4) = y.year::VARCHAR
        ) AS bulletin_price
    FROM all_years y LEFT JOIN gold_annual_totals t ON t.year = y.year
    WHERE y.year IS NOT NULL
)
SELECT *, export_tonnes / nullif(mined_tonnes, 0) AS export_share, export_brl / nullif(jobs, 0) AS brl_per_job
FROM figures
