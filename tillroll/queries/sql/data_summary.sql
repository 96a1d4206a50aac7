-- The mean is rounded half-even in whole cents.
SELECT (SELECT count(*) FROM clean_customers) AS customers_count,
       (SELECT count(*) FROM clean_products) AS products_count,
       (SELECT count(*) FROM valid_transactions) AS transactions_count,
       n AS revenue_records_count,
       ifnull((whole + (2 * rest + whole % 2 > n)::INT) * 0.01, 0)::DECIMAL(20, 2)
           AS avg_customer_revenue,
       ifnull(largest, 0)::DECIMAL(20, 2) AS max_customer_revenue,
       ifnull(smallest, 0)::DECIMAL(20, 2) AS min_customer_revenue,
       ifnull(cents * 0.01, 0)::DECIMAL(20, 2) AS total_revenue
FROM (
    SELECT count(*) AS n, max(total_amount) AS largest, min(total_amount) AS smallest,
           (sum(total_amount) * 100)::HUGEINT AS cents, cents // n AS whole, cents % n AS rest
    FROM customer_revenue
)
