SELECT customer_id, first_name, last_name, email,
       ifnull(spent, 0) AS total_amount,
       ifnull(purchases, 0) AS transaction_count,
       ifnull(avg_transaction_amount, 0)::DECIMAL(10, 2) AS avg_transaction_amount,
       ifnull(first_day, registration_date) AS first_transaction_date,
       ifnull(last_day, registration_date) AS last_transaction_date
FROM clean_customers
LEFT JOIN buyer_figures USING (customer_id)
