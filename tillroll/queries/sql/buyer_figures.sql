-- Each buyer's totals. Means are taken in whole cents, because `avg` would go through a double.
SELECT customer_id,
       sum(amount)::DECIMAL(20, 2) AS spent,
       count(*) AS purchases,
       (((sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2)
           AS avg_transaction_amount,
       min(transaction_date) AS first_day,
       max(transaction_date) AS last_day
FROM valid_transactions
GROUP BY ALL
