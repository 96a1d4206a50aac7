SELECT product_id, category, price,
       ifnull(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
       ifnull(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (days > 1) AS repeat_buyers,
       (((sum(amount) * 200)::HUGEINT + sum(quantity)) // (2 * sum(quantity)) * 0.01)
           ::DECIMAL(10, 2) AS realised_price,
       max(transaction_date) AS last_sale_date
FROM product_dimension
LEFT JOIN (
    SELECT *, count(DISTINCT transaction_date) OVER (PARTITION BY product_id, customer_id) AS days
    FROM valid_transactions
) USING (product_id)
GROUP BY ALL
