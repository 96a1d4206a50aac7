SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (DATE '2025-01-01' - max(transaction_date))::INT AS recency_days,
           count(DISTINCT transaction_date) AS purchase_days,
           sum(amount)::DECIMAL(20, 2) AS total_amount
    FROM valid_transactions
    WHERE transaction_date < DATE '2025-01-01'
    GROUP BY ALL
)
