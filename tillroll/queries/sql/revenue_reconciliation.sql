SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'undated') AS month, outcome,
       count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount_total,
       count(*) - count(amount) AS unreadable_amounts
FROM transaction_outcomes
GROUP BY ALL
