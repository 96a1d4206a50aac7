SELECT product_id, product_name, standard_category AS category, price
FROM interpreted_products
