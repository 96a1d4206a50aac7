-- Every transaction with the first rule that it breaks, or 'loaded'.
SELECT *,
       CASE WHEN transaction_date IS NULL THEN 'invalid_date'
            WHEN line_no NOT IN (SELECT line_no FROM dedup_transactions) THEN 'duplicate'
            WHEN (quantity > 0) IS NOT TRUE THEN 'invalid_quantity'
            WHEN (amount > 0) IS NOT TRUE THEN 'invalid_amount'
            WHEN line_no IN (SELECT line_no FROM orphan_customer_transactions)
                THEN 'orphan_customer'
            WHEN line_no IN (SELECT line_no FROM orphan_product_transactions)
                THEN 'orphan_product'
            ELSE 'loaded' END AS outcome
FROM typed_transactions
