SELECT filter_id, year_month[1:4] AS year, avg(yoy_pct) AS mean_yoy_pct FROM filtered_prices GROUP BY ALL
