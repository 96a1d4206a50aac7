SELECT valid_transactions.*, strftime(transaction_date, '%Y-%m') AS month,
       category, price, product_name, registration_date
FROM valid_transactions
JOIN product_dimension USING (product_id)
JOIN customer_dimension USING (customer_id)
