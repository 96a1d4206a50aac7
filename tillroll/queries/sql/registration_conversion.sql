SELECT strftime(registration_date, '%Y-%m') AS cohort_month, count(*) AS customers,
       count(days[1]) AS buyers, count(days[2]) AS repeat_buyers,
       median(days[1] - registration_date) AS median_days_to_first,
       median(days[2] - days[1]) AS median_days_to_second
FROM customer_dimension
LEFT JOIN (
    SELECT customer_id, list_sort(list(DISTINCT transaction_date)) AS days
    FROM valid_transactions
    GROUP BY ALL
) USING (customer_id)
GROUP BY ALL
