SELECT domain, count(DISTINCT d.customer_id) AS customers, count(DISTINCT t.customer_id) AS buyers,
       ifnull(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT DISTINCT customer_id, lower(rtrim(split_part(email, '@', 2), chr(10))) AS domain
    FROM clean_customers
    WHERE customer_id IS NOT NULL
) d
LEFT JOIN valid_transactions t ON t.customer_id = d.customer_id
GROUP BY ALL
