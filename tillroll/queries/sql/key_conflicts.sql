SELECT table_name, record_id, count(*) AS row_count, count(DISTINCT content) AS versions
FROM (
    SELECT 'customers' AS table_name, customer_id AS record_id, c::VARCHAR AS content
    FROM clean_customers c
    UNION ALL
    SELECT 'products', product_id, p::VARCHAR FROM clean_products p
    UNION ALL
    SELECT 'transactions', transaction_id, t::VARCHAR
    FROM (SELECT * EXCLUDE (line_no) FROM valid_transactions) t
)
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
