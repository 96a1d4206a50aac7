SELECT *,
       CASE WHEN customer_id IS NULL THEN 'null_id'
            WHEN customer_id IN (SELECT customer_id FROM clean_customers) THEN 'ok'
            WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'removed'
            ELSE 'unknown' END AS customer_status,
       CASE WHEN product_id IS NULL THEN 'null_id'
            WHEN product_id IN (SELECT product_id FROM clean_products) THEN 'ok'
            WHEN product_id IN (SELECT product_id FROM raw_products) THEN 'removed'
            ELSE 'unknown' END AS product_status
FROM clean_transactions
ANTI JOIN valid_transactions USING (line_no)
