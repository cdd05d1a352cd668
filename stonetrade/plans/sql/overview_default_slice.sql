SELECT *
FROM gold_export_fact
WHERE year IN (SELECT DISTINCT year FROM dollar_fact ORDER BY year DESC NULLS LAST LIMIT 3)
    AND country_name IN (SELECT DISTINCT country_name FROM dollar_fact ORDER BY country_name NULLS LAST LIMIT 5)
