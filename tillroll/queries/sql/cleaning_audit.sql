-- Row counts after each rule; a rule's removals are the drop from the count before.
SELECT table_name, rows_in, rows_out, rows_in - rows_out AS rows_removed,
       rows_in - with_email AS invalid_emails, with_email - dated AS invalid_dates,
       dated - first_copies AS duplicates, first_copies - rows_out AS invalid_numbers
FROM (
    SELECT 'customers' AS table_name, (SELECT count(*) FROM raw_customers) AS rows_in,
           (SELECT count(*) FROM filter_valid_emails) AS with_email,
           count(*) AS dated, count(*) AS first_copies, count(*) AS rows_out
    FROM clean_customers
    UNION ALL
    SELECT 'products', count(*), count(*), count(*), count(*), (SELECT count(*) FROM clean_products)
    FROM raw_products
    UNION ALL
    SELECT 'transactions', count(*), count(*), (SELECT count(*) FROM filter_valid_dates),
           (SELECT count(*) FROM dedup_transactions), (SELECT count(*) FROM clean_transactions)
    FROM raw_transactions
)
