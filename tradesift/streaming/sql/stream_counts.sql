SELECT 'count_for_country' AS report, label AS report_key, n FROM {{count_for_country}}
UNION ALL SELECT 'count_by_year', year::VARCHAR, n FROM {{count_by_year}}
UNION ALL SELECT 'count_by_category', category, n FROM {{count_by_category}}
UNION ALL SELECT 'count_by_flow', flow, n FROM {{count_by_flow}}
