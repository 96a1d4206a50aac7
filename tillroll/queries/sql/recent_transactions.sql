SELECT valid_transactions.*, first_name, last_name, product_name
FROM valid_transactions
JOIN clean_customers USING (customer_id)
JOIN clean_products USING (product_id)
