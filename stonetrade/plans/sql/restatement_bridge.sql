WITH loads AS (
    SELECT batch_id AS as_of_batch, row_number() OVER (ORDER BY batch_id) AS step
    FROM (SELECT DISTINCT batch_id FROM bronze_exports)
), seen AS (
    SELECT as_of_batch, step, batch_id = as_of_batch AS is_new, year, tariff_code, fob_usd, weight_kg, price
    FROM valid_records JOIN loads ON batch_id <= as_of_batch
), stats AS (
    SELECT
        step, tariff_code, avg(price) AS mean_price,
        CASE WHEN min(price) < max(price) THEN stddev_samp(price) END AS std_price
    FROM seen GROUP BY ALL
), judged AS (
    SELECT
        as_of_batch, year, is_new,
        coalesce(abs(price - later.mean_price) > 3 * later.std_price, false) AS is_outlier,
        NOT is_new AND coalesce(abs(price - earlier.mean_price) > 3 * earlier.std_price, false) AS was_outlier,
        CASE WHEN is_outlier THEN later.mean_price * weight_kg ELSE fob_usd END AS closing,
        CASE WHEN is_new THEN 0 WHEN was_outlier THEN earlier.mean_price * weight_kg ELSE fob_usd END AS opening
    FROM seen
    JOIN stats later ON later.tariff_code = seen.tariff_code AND later.step = seen.step
    LEFT JOIN stats earlier ON earlier.tariff_code = seen.tariff_code AND earlier.step = seen.step - 1
    WHERE year IS NOT NULL
)
SELECT
    as_of_batch, year, sum(opening) AS opening_fob,
    count(*) FILTER (is_new) AS loaded_records, coalesce(sum(closing) FILTER (is_new), 0) AS loaded_fob,
    count(*) FILTER (is_outlier AND NOT is_new AND NOT was_outlier) AS repaired_records,
    coalesce(sum(closing - opening) FILTER (is_outlier AND NOT is_new AND NOT was_outlier), 0) AS repair_change,
    count(*) FILTER (was_outlier AND NOT is_outlier) AS restored_records,
    coalesce(sum(closing - opening) FILTER (was_outlier AND NOT is_outlier), 0) AS restore_change,
    coalesce(sum(closing - opening) FILTER (was_outlier AND is_outlier), 0) AS revalue_change,
    sum(closing) AS closing_fob
FROM judged
GROUP BY as_of_batch, year
