SELECT strftime(transaction_date, '%Y-%m') AS month,
       CASE WHEN total_amount >= 200 THEN 'High Value'
            WHEN total_amount >= 100 THEN 'Medium Value'
            WHEN total_amount < 100 THEN 'Low Value'
            ELSE 'No History' END AS customer_segment,
       sum(amount)::DECIMAL(20, 2) AS revenue, count(*) AS transaction_count,
       count(DISTINCT t.customer_id) AS unique_customers
FROM valid_transactions t
ASOF LEFT JOIN revenue_archive a
    ON a.customer_id = t.customer_id AND t.transaction_date >= a.snapshot_date
GROUP BY ALL
