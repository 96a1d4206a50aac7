SELECT *,
       CASE WHEN table_name = 'Customer Revenue' THEN (FROM total_revenue_label) END AS summary
FROM table_counts
