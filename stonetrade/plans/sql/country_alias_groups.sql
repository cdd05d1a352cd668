WITH RECURSIVE pairs AS (
    SELECT country_code, country_name, count(*) AS records
    FROM bronze_exports WHERE country_code IS NOT NULL AND country_name IS NOT NULL GROUP BY ALL
), reach(country_code, reached) AS (
    SELECT country_code, country_code FROM pairs
    UNION
    SELECT reach.country_code, b.country_code
    FROM reach JOIN pairs a ON a.country_code = reached JOIN pairs b ON b.country_name = a.country_name
), members AS (
    SELECT country_code, country_name, records, min(reached) AS group_code
    FROM pairs JOIN reach USING (country_code) GROUP BY ALL
), labels AS (
    SELECT group_code, country_name AS group_name FROM members GROUP BY group_code, country_name
    QUALIFY row_number() OVER (PARTITION BY group_code ORDER BY sum(records) DESC, country_name) = 1
)
SELECT members.*, group_name, count(*) OVER (PARTITION BY group_code) AS group_pairs
FROM members JOIN labels USING (group_code)
