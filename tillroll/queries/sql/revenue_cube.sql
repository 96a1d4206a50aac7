SELECT ifnull(f.month, 'ALL') AS month, ifnull(f.category, 'ALL') AS category,
       ifnull(segment, 'ALL') AS customer_segment,
       sum(amount)::DECIMAL(20, 2) AS revenue, count(*) AS transaction_count,
       count(DISTINCT customer_id) AS unique_customers
FROM transaction_facts f
JOIN (SELECT DISTINCT customer_id, customer_segment AS segment FROM customer_segments)
    USING (customer_id)
GROUP BY CUBE (f.month, f.category, segment)
HAVING count(*) > 0
