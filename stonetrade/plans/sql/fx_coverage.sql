WITH sold AS (
    SELECT f.year, f.year_month, f.fob_usd, r.fx_rate IS NULL AS uses_fallback
    FROM dollar_fact f LEFT JOIN silver_monthly_fx r USING (year_month)
)
SELECT
    year, sum(fob_usd) AS fob_usd, count(DISTINCT year_month) FILTER (uses_fallback) AS months_without_rate,
    coalesce(sum(fob_usd) FILTER (uses_fallback), 0) AS fallback_fob_usd,
    100 * fallback_fob_usd / sum(fob_usd) AS fallback_pct, (SELECT avg(fx_rate) FROM silver_monthly_fx) AS fallback_rate
FROM sold
GROUP BY year
