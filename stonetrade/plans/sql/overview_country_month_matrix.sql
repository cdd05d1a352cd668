SELECT
    filter_id, country_name,
    sum(if(month = 1, f.fob_usd, 0)) AS m01, sum(if(month = 2, f.fob_usd, 0)) AS m02,
    sum(if(month = 3, f.fob_usd, 0)) AS m03, sum(if(month = 4, f.fob_usd, 0)) AS m04,
    sum(if(month = 5, f.fob_usd, 0)) AS m05, sum(if(month = 6, f.fob_usd, 0)) AS m06,
    sum(if(month = 7, f.fob_usd, 0)) AS m07, sum(if(month = 8, f.fob_usd, 0)) AS m08,
    sum(if(month = 9, f.fob_usd, 0)) AS m09, sum(if(month = 10, f.fob_usd, 0)) AS m10,
    sum(if(month = 11, f.fob_usd, 0)) AS m11, sum(if(month = 12, f.fob_usd, 0)) AS m12
FROM filtered_fact f JOIN overview_top_countries USING (filter_id, country_name)
WHERE rank <= 8
GROUP BY ALL
