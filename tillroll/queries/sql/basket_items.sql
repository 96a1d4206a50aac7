-- The distinct products of each customer and day, with the number of baskets that there are.
SELECT DISTINCT basket, product_id, max(basket) OVER () AS all_baskets
FROM (
    SELECT dense_rank() OVER (ORDER BY customer_id, transaction_date) AS basket, product_id
    FROM valid_transactions
)
