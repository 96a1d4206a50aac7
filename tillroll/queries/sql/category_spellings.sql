SELECT *, count(*) OVER (PARTITION BY category) AS spellings
FROM (
    SELECT CASE WHEN p.category NOT IN (FROM missing_markers) THEN p.category ELSE '' END
               AS raw_category,
           standard_category AS category,
           count(*) AS product_rows
    FROM interpreted_products p
    GROUP BY 1, 2
)
