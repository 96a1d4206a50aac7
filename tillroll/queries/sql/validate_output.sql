WITH stages(stage, counts) AS (
    VALUES
        ('raw', [
            (SELECT (count(*) = 0)::BIGINT FROM raw_customers),
            (SELECT (count(*) = 0)::BIGINT FROM raw_products),
            (SELECT (count(*) = 0)::BIGINT FROM raw_transactions),
            (SELECT (count(*) = 0)::BIGINT FROM stored_revenue),
            (SELECT count(*) FROM raw_customers
             WHERE NOT contains(email, '@') AND email NOT IN (FROM missing_markers)),
            (SELECT count(*) FROM typed_transactions WHERE amount <= 0)]),
        ('loaded', [
            (SELECT (count(*) = 0)::BIGINT FROM clean_customers),
            (SELECT (count(*) = 0)::BIGINT FROM clean_products),
            (SELECT (count(*) = 0)::BIGINT FROM valid_transactions),
            (SELECT (count(*) = 0)::BIGINT FROM merged_revenue),
            (SELECT count(*) FROM clean_customers WHERE NOT contains(email, '@')),
            (SELECT count(*) FROM valid_transactions WHERE amount <= 0)])
)
SELECT stage, check_name, violations, violations = 0 AS passed,
       violations > 0 AND violations = sum(violations) OVER (PARTITION BY stage ORDER BY check_no)
           AS first_failure
FROM (
    SELECT stage, unnest(counts) AS violations, unnest(range(6)) AS check_no,
           unnest(['customers_empty', 'products_empty', 'transactions_empty',
                   'customer_revenue_empty', 'email_without_at', 'amount_not_positive'])
               AS check_name
    FROM stages
)
