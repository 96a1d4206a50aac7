SELECT line_no, customer_id, row_number() OVER ledger AS purchase_no,
       (sum(amount) OVER ledger)::DECIMAL(20, 2) AS running_total,
       CASE WHEN running_total >= 200 THEN 'High Value'
            WHEN running_total >= 100 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment,
       (transaction_date - lag(transaction_date) OVER ledger)::INT AS days_since_previous
FROM valid_transactions
WINDOW ledger AS (PARTITION BY customer_id ORDER BY transaction_date, line_no)
