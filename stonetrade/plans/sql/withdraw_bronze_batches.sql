SELECT e.year, e.total_fob_usd AS fob_usd_before, t.total_fob_usd, t.total_fob_brl, index_value, risk_level
FROM gold_annual_totals e
LEFT JOIN gold_annual_totals__remaining t ON t.year IS NOT DISTINCT FROM e.year
LEFT JOIN vulnerability_index__remaining i ON i.year = e.year
