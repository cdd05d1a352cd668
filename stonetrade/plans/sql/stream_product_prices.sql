WITH plain AS (
    SELECT mes, produto, [
        CASE WHEN contains(cell, ',') THEN replace(replace(trim(cell, ' '), '.', ''), ',', '.') ELSE trim(cell, ' ') END
        FOR cell IN [fob_usd, volume_m2]
    ] AS cells
    FROM ingest_bulletins
), parsed AS (
    SELECT mes, produto, [
        TRY_CAST(CASE WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN cell END AS DOUBLE) FOR cell IN cells
    ] AS numbers
    FROM plain
)
SELECT
    mes AS year_month, produto AS product, count(*) AS lines, sum(numbers[2]) AS volume_m2, sum(numbers[1]) AS fob_usd,
    fob_usd / nullif(volume_m2, 0) AS price
FROM parsed
GROUP BY mes, produto
