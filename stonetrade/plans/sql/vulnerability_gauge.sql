SELECT
    year, index_value, risk_level, coalesce(lag(index_value) OVER (ORDER BY year), 0) AS previous_index,
    round(index_value - previous_index, 4) AS index_change
FROM vulnerability_index
QUALIFY year = max(year) OVER ()
