SELECT *
FROM (VALUES
    ('Customers', (SELECT count(*) FROM clean_customers)),
    ('Products', (SELECT count(*) FROM clean_products)),
    ('Transactions', (SELECT count(*) FROM valid_transactions)),
    ('Customer Revenue', (SELECT count(*) FROM customer_revenue))
) counts(table_name, record_count)
