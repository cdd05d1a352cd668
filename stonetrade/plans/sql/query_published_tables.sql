SELECT year, rank, country_name, fob_usd, risk_level
FROM gold_destination_ranking JOIN vulnerability_index USING (year)
WHERE year >= 2020 AND (rank <= 3 OR instr(country_name, 'd''') > 0)
