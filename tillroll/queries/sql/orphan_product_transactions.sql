SELECT *
FROM clean_transactions
ANTI JOIN clean_products USING (product_id)
