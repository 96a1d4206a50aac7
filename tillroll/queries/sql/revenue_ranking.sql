SELECT *, row_number() OVER (ORDER BY total_amount DESC, customer_id) AS position
FROM customer_revenue
