-- Each rule numbers the rows that earlier rules have kept, and rejects all but the first.
WITH by_id AS (
    SELECT *,
           CASE WHEN customer_id IS NULL THEN 'null_id'
                WHEN row_number() OVER (
                    PARTITION BY customer_id
                    ORDER BY registration_date, email, first_name, last_name) > 1
                THEN 'repeated_id' END AS earlier
    FROM clean_customers
),
by_email AS (
    SELECT customer_id, email,
           coalesce(earlier, CASE WHEN row_number() OVER (
               PARTITION BY email, earlier ORDER BY registration_date, customer_id) > 1
               THEN 'repeated_email' END) AS reason
    FROM by_id
),
by_parent AS (
    SELECT *,
           CASE WHEN transaction_id IS NULL THEN 'null_id'
                WHEN customer_id NOT IN (SELECT customer_id FROM by_email WHERE reason IS NULL)
                THEN 'parent_rejected' END AS earlier
    FROM valid_transactions
),
judged AS (
    SELECT 'customers' AS table_name, customer_id AS record_id, email, NULL::BIGINT AS line_no,
           reason
    FROM by_email
    UNION ALL
    SELECT 'products', product_id, NULL, NULL,
           CASE WHEN product_id IS NULL THEN 'null_id'
                WHEN row_number() OVER (
                    PARTITION BY product_id ORDER BY category, price, product_name) > 1
                THEN 'repeated_id' END
    FROM clean_products
    UNION ALL
    SELECT 'transactions', transaction_id, NULL, line_no,
           coalesce(earlier, CASE WHEN row_number() OVER (
               PARTITION BY transaction_id, earlier ORDER BY line_no) > 1 THEN 'repeated_id' END)
    FROM by_parent
)
SELECT * FROM judged WHERE reason IS NOT NULL
