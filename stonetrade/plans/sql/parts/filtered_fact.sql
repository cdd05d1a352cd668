SELECT filter_id, f.*
FROM dashboard_filters d JOIN dollar_fact f
    ON (coalesce(len(d.years), 0) = 0 OR list_contains(d.years, f.year))
    AND (coalesce(len(d.countries), 0) = 0 OR list_contains(d.countries, f.country_name))
    AND (coalesce(len(d.descriptions), 0) = 0 OR list_contains(d.descriptions, f.tariff_desc))
