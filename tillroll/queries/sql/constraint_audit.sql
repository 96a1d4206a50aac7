SELECT split_part(name, ' ', 1) AS table_name, split_part(name, ' ', 2) AS rule,
       split_part(name, ' ', 3) AS column_name, violations
FROM (
    SELECT count(*) - count(COLUMNS('(.*)')) AS "customers not_null \1",
           count(COLUMNS('(customer_id|email)')) - count(DISTINCT COLUMNS('(customer_id|email)'))
               AS "customers unique \1"
    FROM clean_customers
    UNION ALL BY NAME
    SELECT count(*) - count(COLUMNS('(.*)')) AS "products not_null \1",
           count(product_id) - count(DISTINCT product_id) AS "products unique product_id",
           count(*) FILTER (price <= 0) AS "products positive price"
    FROM clean_products
    UNION ALL BY NAME
    SELECT count(*) - count(COLUMNS('(.*)')) AS "transactions not_null \1",
           count(transaction_id) - count(DISTINCT transaction_id)
               AS "transactions unique transaction_id",
           count(*) FILTER (quantity <= 0) AS "transactions positive quantity",
           count(*) FILTER (amount <= 0) AS "transactions positive amount",
           (SELECT count(customer_id) FROM valid_transactions
            ANTI JOIN clean_customers USING (customer_id))
               AS "transactions foreign_key customer_id",
           (SELECT count(product_id) FROM valid_transactions
            ANTI JOIN clean_products USING (product_id))
               AS "transactions foreign_key product_id"
    FROM (SELECT * EXCLUDE (line_no) FROM valid_transactions)
    UNION ALL BY NAME
    SELECT count(*) - count(COLUMNS('(.*)')) AS "customer_revenue not_null \1",
           count(customer_id) - count(DISTINCT customer_id)
               AS "customer_revenue unique customer_id",
           (SELECT count(customer_id) FROM merged_revenue
            ANTI JOIN clean_customers USING (customer_id))
               AS "customer_revenue foreign_key customer_id"
    FROM merged_revenue
)
UNPIVOT (violations FOR name IN (COLUMNS(*)))
