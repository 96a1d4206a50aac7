-- Frequent sets grow by one product at a time, each with the baskets that contain it.
WITH RECURSIVE occurrences AS (
    SELECT basket, [product_id] AS products
    FROM basket_items
    UNION ALL
    SELECT basket, list_append(products, product_id)
    FROM occurrences
    JOIN basket_items USING (basket)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= greatest(5, all_baskets / 1000)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       count(*) AS basket_count
FROM occurrences
WHERE len(products) > 1
GROUP BY ALL
