SELECT d.day AS transaction_date,
       (sum(amount) FILTER (t.transaction_date = d.day))::DECIMAL(20, 2) AS revenue,
       (sum(amount) FILTER (t.transaction_date > d.day - 7))::DECIMAL(20, 2) AS revenue_7d,
       sum(amount)::DECIMAL(20, 2) AS revenue_28d,
       count(DISTINCT customer_id) AS active_customers_28d
FROM (SELECT DISTINCT transaction_date AS day FROM valid_transactions) d
JOIN valid_transactions t ON t.transaction_date BETWEEN d.day - 27 AND d.day
GROUP BY d.day
