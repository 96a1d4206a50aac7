SELECT product_id, product_name, category, price_value AS price
FROM interpreted_products
WHERE price_value > 0
