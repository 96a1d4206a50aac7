-- Addresses are one edit apart if a wildcard for one character or none makes them equal.
WITH patterns AS (
    SELECT address, row_count,
           unnest([address[:i] || '*' || address[i + 1:], address[:i] || '*' || address[i + 2:]])
               AS pattern
    FROM (
        SELECT *, unnest(range(length(address) + 1)) AS i
        FROM (
            SELECT lower(rtrim(email, chr(10))) AS address, count(*) AS row_count
            FROM clean_customers
            GROUP BY ALL
        )
    )
)
SELECT DISTINCT a.address AS email_a, b.address AS email_b,
       a.row_count AS rows_a, b.row_count AS rows_b
FROM patterns a
JOIN patterns b ON a.pattern = b.pattern AND a.address < b.address
