SELECT cohort_month, date_diff('month', registration_date, transaction_date)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       sum(amount)::DECIMAL(20, 2) AS revenue, active_customers / cohort_size AS retention
FROM valid_transactions
JOIN (
    SELECT *, strftime(registration_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_dimension
) USING (customer_id)
GROUP BY 1, 2, 3
