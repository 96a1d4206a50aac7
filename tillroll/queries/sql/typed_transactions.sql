-- Every raw transaction with its cells read; unreadable ones are null.
SELECT line_no, transaction_id, customer_id, product_id,
       CASE WHEN regexp_full_match(t.transaction_date, '\d{4}-\d{1,2}-\d{1,2}')
                 AND t.transaction_date NOT LIKE '0000%'
            THEN try_cast(t.transaction_date AS DATE) END AS transaction_date,
       CASE WHEN q.number = floor(q.number) THEN q.number::BIGINT END AS quantity,
       a.number AS amount,
       received_at
FROM raw_transactions t
LEFT JOIN number_cells q ON q.cell = t.quantity
LEFT JOIN number_cells a ON a.cell = t.amount
