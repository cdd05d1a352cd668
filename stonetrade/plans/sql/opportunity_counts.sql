SELECT
    filter_id, count(market) AS markets, count(*) FILTER (status = 'UNEXPLORED') AS unexplored,
    count(*) FILTER (status = 'UNDEREXPLORED') AS underexplored
FROM dashboard_filters LEFT JOIN opportunity_gaps USING (filter_id)
GROUP BY filter_id
