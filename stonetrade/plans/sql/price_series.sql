SELECT filter_id, year_month, product, category, price, yoy_pct FROM filtered_prices
