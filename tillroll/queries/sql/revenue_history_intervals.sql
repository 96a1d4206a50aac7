SELECT customer_id, min(snapshot_date) AS valid_from,
       last(next_date ORDER BY snapshot_date) AS valid_to, total_amount, transaction_count
FROM (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY customer_id, total_amount, transaction_count ORDER BY snapshot_date) AS island
    FROM revenue_archive
    JOIN snapshot_dates USING (snapshot_date)
)
GROUP BY customer_id, total_amount, transaction_count, island
