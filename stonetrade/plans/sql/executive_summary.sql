SELECT
    year, round(total_fob_usd / 1e9, 2) AS fob_bn, t.countries, index_value, risk_level,
    string_agg(coalesce(country_name, 'None') || ' (' || round(pct_total::DECIMAL(9, 2), 1) || '%)', ', ' ORDER BY rank)
        AS top_destinations
FROM gold_annual_totals t JOIN vulnerability_index USING (year) JOIN gold_destination_ranking USING (year)
WHERE rank <= 3 AND year = (SELECT max(year) FROM dollar_fact)
GROUP BY ALL
