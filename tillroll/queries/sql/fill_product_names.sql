SELECT product_id, filled_name AS product_name, category, price
FROM interpreted_products
