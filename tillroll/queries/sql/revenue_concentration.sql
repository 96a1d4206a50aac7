SELECT customer_id, total_amount, cumulative_amount,
       cumulative_amount::DOUBLE / grand_total AS cumulative_share,
       CASE WHEN cumulative_amount - total_amount < grand_total * 0.80 THEN 'A'
            WHEN cumulative_amount - total_amount < grand_total * 0.95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM (
    SELECT *, (sum(total_amount) OVER ())::DECIMAL(20, 2) AS grand_total,
           (sum(total_amount) OVER (ORDER BY total_amount DESC, customer_id))::DECIMAL(20, 2)
               AS cumulative_amount
    FROM customer_revenue
)
