SELECT
    filter_id, coalesce(sum(fob_usd), 0) / 1e9 AS fob_bn, count(DISTINCT country_name) AS countries,
    count(DISTINCT tariff_desc) AS products, count(DISTINCT state) AS states, count(fob_usd) AS fact_rows
FROM dashboard_filters LEFT JOIN filtered_fact USING (filter_id)
GROUP BY filter_id
