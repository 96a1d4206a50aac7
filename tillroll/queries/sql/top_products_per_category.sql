SELECT category, month,
       (row_number() OVER (PARTITION BY category, month ORDER BY revenue DESC, product_id))::INT
           AS position,
       product_id, product_name, revenue, units,
       revenue::DOUBLE / sum(revenue) OVER (PARTITION BY category, month) AS revenue_share
FROM (
    SELECT category, month, product_id, product_name,
           sum(amount)::DECIMAL(20, 2) AS revenue, sum(quantity)::BIGINT AS units
    FROM transaction_facts
    GROUP BY ALL
)
QUALIFY position <= 10
