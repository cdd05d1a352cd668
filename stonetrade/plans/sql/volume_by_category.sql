SELECT filter_id, year_month, category, coalesce(sum(volume_m2), 0) AS volume_m2 FROM filtered_prices GROUP BY ALL
