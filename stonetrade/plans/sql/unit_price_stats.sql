SELECT
    tariff_code, count(*) AS records, avg(price) AS mean_price,
    CASE WHEN count(*) > 1 AND min(price) = max(price) THEN 0 ELSE stddev_samp(price) END AS std_price,
    mean_price - 3 * std_price AS lower_bound, mean_price + 3 * std_price AS upper_bound
FROM valid_records
GROUP BY tariff_code
