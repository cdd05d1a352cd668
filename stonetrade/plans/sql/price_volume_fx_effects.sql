WITH flows AS (
    SELECT
        year, country_code, tariff_code, sum(fob_brl) AS revenue, sum(weight_kg) AS q,
        sum(fob_usd) / sum(weight_kg) AS p, sum(fob_brl) / sum(fob_usd) AS r
    FROM gold_export_fact GROUP BY ALL
), effects AS (
    SELECT a.year, a.country_code, a.tariff_code, [
        if(abs(amount) < 0.005, 0, amount)
        FOR amount IN [a.revenue - b.revenue, (a.q - b.q) * b.p * b.r, a.q * (a.p - b.p) * b.r, a.q * a.p * (a.r - b.r)]
    ] AS amounts
    FROM flows a
    JOIN flows b ON a.country_code = b.country_code AND a.tariff_code = b.tariff_code AND b.year = a.year - 1
)
SELECT
    year, country_code, tariff_code,
    amounts[1] AS change_brl, amounts[2] AS volume_effect, amounts[3] AS price_effect, amounts[4] AS fx_effect
FROM effects
