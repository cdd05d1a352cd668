SELECT
    v.*, (price - mean_price) / nullif(std_price, 0) AS z_score,
    coalesce(abs(z_score) > 3, false) AS is_repaired,
    CASE WHEN is_repaired THEN mean_price * weight_kg ELSE fob_usd END AS repaired_fob
FROM valid_records v JOIN unit_price_stats USING (tariff_code)
