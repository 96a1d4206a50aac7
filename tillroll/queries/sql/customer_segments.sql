SELECT customer_id, concat(first_name, ' ', last_name) AS customer_name, email,
       spent AS total_amount, purchases AS transaction_count, avg_transaction_amount,
       CASE WHEN spent >= 200 THEN 'High Value'
            WHEN spent >= 100 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment
FROM clean_customers
JOIN buyer_figures USING (customer_id)
