SELECT
    *,
    CASE WHEN regexp_full_match(year_month, '\d{4}-(0[1-9]|1[0-2])')
        THEN year_month[1:4]::INTEGER * 12 + year_month[6:7]::INTEGER END AS month_no
FROM price_yoy
