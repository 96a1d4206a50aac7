SELECT product_id, filled_name AS product_name, standard_category AS category, price_value AS price
FROM interpreted_products
WHERE price_value > 0
