SELECT
    filter_id, r.*, 0.08 * size_bn AS potential_bn, potential_bn - exports_bn AS gap_bn,
    row_number() OVER (PARTITION BY filter_id ORDER BY score DESC NULLS LAST, market, country_name) AS rank
FROM dashboard_filters JOIN opportunity_radar r ON statuses IS NULL OR list_contains(statuses, status)
