WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(rtrim(email, chr(10))) AS address
    FROM clean_customers
    WHERE customer_id IS NOT NULL
),
reachable AS (
    SELECT customer_id AS origin, customer_id FROM addresses
    UNION
    SELECT origin, b.customer_id
    FROM reachable
    JOIN addresses a USING (customer_id)
    JOIN addresses b ON b.address = a.address AND b.customer_id > origin
)
SELECT customer_id, cluster_id, count(*) OVER members AS cluster_size,
       ifnull(sum(total_amount) OVER members, 0)::DECIMAL(20, 2) AS cluster_revenue
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reachable GROUP BY ALL)
LEFT JOIN customer_revenue USING (customer_id)
WINDOW members AS (PARTITION BY cluster_id)
