SELECT strftime(transaction_date, '%Y-%m') AS month,
       count(DISTINCT customer_id) AS unique_customers,
       sum(amount)::DECIMAL(20, 2) AS monthly_revenue,
       count(*) AS transaction_count,
       (((sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2)
           AS avg_transaction_amount
FROM valid_transactions
GROUP BY ALL
