SELECT line_no, amount, (quantity * price)::DECIMAL(20, 2) AS expected_amount,
       transaction_date < registration_date AS before_registration,
       transaction_date > received_at::DATE AS after_arrival,
       amount NOT BETWEEN expected_amount * 0.5 AND expected_amount * 2 AS price_mismatch
FROM transaction_facts
JOIN (SELECT line_no, received_at FROM raw_transactions) USING (line_no)
WHERE before_registration OR after_arrival OR price_mismatch
