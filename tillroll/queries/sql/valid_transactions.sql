SELECT *
FROM clean_transactions
SEMI JOIN clean_customers USING (customer_id)
SEMI JOIN clean_products USING (product_id)
