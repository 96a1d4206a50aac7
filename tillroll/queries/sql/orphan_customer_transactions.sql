SELECT *
FROM clean_transactions
ANTI JOIN clean_customers USING (customer_id)
