SELECT customer_id, sum(amount)::DECIMAL(20, 2) AS total_amount, count(*) AS transaction_count
FROM valid_transactions
GROUP BY ALL
