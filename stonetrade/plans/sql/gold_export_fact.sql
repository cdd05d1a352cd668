WITH rated AS (
    SELECT f.*, coalesce(r.fx_rate, (SELECT avg(fx_rate) FROM silver_monthly_fx)) AS fx_rate
    FROM dollar_fact f LEFT JOIN silver_monthly_fx r USING (year_month)
)
SELECT *, fob_usd * fx_rate AS fob_brl FROM rated
