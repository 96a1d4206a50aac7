SELECT r.* EXCLUDE (received_at), outcome AS reason
FROM raw_transactions r
JOIN transaction_outcomes o ON o.line_no = r.line_no
WHERE outcome <> 'loaded'
