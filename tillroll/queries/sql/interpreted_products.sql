-- Every raw product with what each cleaning rule makes of it.
SELECT p.* EXCLUDE (stripped),
       CASE WHEN product_name NOT IN (FROM missing_markers) THEN product_name
            ELSE 'Unknown Product' END AS filled_name,
       CASE WHEN category IS NULL OR category IN (FROM missing_markers) THEN 'Unknown'
            WHEN lower(stripped) = 'office_supplies' THEN 'Office Supplies'
            WHEN stripped = '' THEN ''
            ELSE array_to_string([
                upper(run[1]) || lower(run[2:])
                FOR run IN regexp_extract_all(
                    stripped, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')
            ], '') END AS standard_category,
       n.number AS price_value
FROM (
    SELECT *, regexp_replace(category, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS stripped
    FROM raw_products
) p
LEFT JOIN number_cells n ON n.cell = p.price
