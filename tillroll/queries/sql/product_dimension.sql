-- The listing that stands for each product id.
SELECT *
FROM clean_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY category, price, product_name) = 1
