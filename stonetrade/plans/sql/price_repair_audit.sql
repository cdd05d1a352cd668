SELECT
    batch_id, year, month, country_code, tariff_code, state, weight_kg, fob_usd AS original_fob, repaired_fob, z_score,
    CASE WHEN z_score > 0 THEN 'HIGH' ELSE 'LOW' END AS side
FROM judged_records
WHERE is_repaired
