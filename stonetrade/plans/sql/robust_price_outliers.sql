WITH centred AS (
    SELECT *, median(price) OVER (PARTITION BY tariff_code) AS median_price FROM judged_records
), spread AS (
    SELECT *, median(abs(price - median_price)) OVER (PARTITION BY tariff_code) AS mad FROM centred
), judged AS (
    SELECT *, mad > 0 AND abs(price - median_price) > 3 * 1.4826 * mad AS is_far FROM spread
)
SELECT
    tariff_code, count(*) AS records, median_price, mad,
    count(*) FILTER (is_far) AS outliers, count(*) FILTER (is_far AND NOT is_repaired) AS missed
FROM judged
GROUP BY ALL
