WITH totals AS (
    SELECT year_month, state, sum(fob_usd) AS fob_usd, sum(fob_brl) AS fob_brl
    FROM gold_export_fact WHERE year_month IS NOT NULL GROUP BY ALL
), known AS (
    SELECT year_month AS rate_month, fx_rate AS carried_rate FROM silver_monthly_fx WHERE fx_rate IS NOT NULL
)
SELECT *, fob_usd * carried_rate AS carried_fob_brl FROM totals ASOF LEFT JOIN known ON year_month >= rate_month
