SELECT * REPLACE (CASE WHEN value NOT IN (FROM missing_markers) THEN value END AS value)
FROM (
    SELECT 'customers' AS table_name, customer_id AS record_id, 'invalid_email' AS reason,
           email AS value
    FROM interpreted_customers
    WHERE NOT has_valid_email
    UNION ALL
    SELECT 'transactions', transaction_id, 'invalid_date', transaction_date
    FROM raw_transactions
    ANTI JOIN filter_valid_dates USING (line_no)
)
