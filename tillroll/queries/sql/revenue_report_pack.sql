SELECT 'customer_profile' AS report, count(*) AS row_count,
       ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM customer_profile
UNION ALL
SELECT 'customer_segments', count(*), ifnull(sum(total_amount), 0)::DECIMAL(20, 2)
FROM customer_segments
UNION ALL
SELECT 'category_revenue', count(*), ifnull(sum(c.category_revenue), 0)::DECIMAL(20, 2)
FROM category_revenue c
UNION ALL
SELECT 'monthly_revenue', count(*), ifnull(sum(m.monthly_revenue), 0)::DECIMAL(20, 2)
FROM monthly_revenue m
UNION ALL
SELECT 'inactive_customers', count(*), NULL
FROM inactive_customers
