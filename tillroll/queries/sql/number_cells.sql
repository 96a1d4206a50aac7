-- Every price, quantity or amount cell that reads as a number, with its value.
SELECT cell, try_cast(trim(cell, E' \t\n\r\f' || chr(11)) AS DECIMAL(10, 2)) AS number
FROM (
    SELECT price AS cell FROM raw_products
    UNION SELECT quantity FROM raw_transactions
    UNION SELECT amount FROM raw_transactions
)
WHERE regexp_full_match(cell, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
