WITH loaded AS (
    SELECT year, count(*) AS records, sum(fob_usd) AS fob_usd FROM valid_records GROUP BY year
), standing AS (
    SELECT year, sum(records)::BIGINT AS records, sum(fob_usd) AS fob_usd FROM upsert_export_revisions GROUP BY year
)
SELECT
    l.year, l.records, l.records - s.records AS superseded_records, l.fob_usd, s.fob_usd AS current_fob_usd,
    100 * (l.fob_usd / s.fob_usd - 1) AS inflation_pct
FROM loaded l JOIN standing s ON l.year IS NOT DISTINCT FROM s.year
