SELECT category,
       count(DISTINCT customer_id) AS unique_customers,
       sum(amount)::DECIMAL(20, 2) AS category_revenue,
       count(*) AS total_transactions,
       (((sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2)
           AS avg_transaction_amount
FROM valid_transactions
JOIN clean_products USING (product_id)
GROUP BY ALL
