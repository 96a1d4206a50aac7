SELECT category, count(*) AS product_count
FROM clean_products
GROUP BY ALL
