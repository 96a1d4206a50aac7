SELECT '2025-01-01T06:00:00' AS execution_date,
       {
           customers: {record_count: customers_count},
           products: {record_count: products_count},
           transactions: {record_count: transactions_count},
           customer_revenue: {record_count: revenue_records_count}
       } AS tables,
       struct_pack(avg_customer_revenue, max_customer_revenue, min_customer_revenue, total_revenue)
           AS revenue_metrics
FROM merged_summary
