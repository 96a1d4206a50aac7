SELECT *
FROM clean_customers
ANTI JOIN valid_transactions USING (customer_id)
