SELECT table_name, record_id, status, count(*) AS transaction_count,
       sum(amount)::DECIMAL(20, 2) AS held_up_revenue,
       sum(if('ok' IN (customer_status, product_status), amount, 0))::DECIMAL(20, 2)
           AS sole_cause_revenue,
       max(transaction_date) AS last_transaction_date
FROM (
    SELECT *, unnest(['customers', 'products']) AS table_name,
           unnest([customer_id, product_id]) AS record_id,
           unnest([customer_status, product_status]) AS status
    FROM orphan_transactions
)
WHERE status IN ('removed', 'unknown')
GROUP BY ALL
