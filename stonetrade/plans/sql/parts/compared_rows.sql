WITH last_two AS (SELECT DISTINCT year FROM dollar_fact WHERE year IS NOT NULL ORDER BY year DESC LIMIT 2),
bounds AS (SELECT min(year) AS base_year, max(year) AS target_year FROM last_two)
SELECT *, if(year = base_year, fob_usd, 0) AS in_base, if(year = target_year, fob_usd, 0) AS in_target
FROM dollar_fact JOIN bounds ON year IN (base_year, target_year)
