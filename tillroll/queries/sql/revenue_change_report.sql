SELECT customer_id,
       CASE WHEN s.total_amount IS NULL THEN 'new'
            WHEN f.total_amount IS NULL THEN 'stale'
            ELSE 'changed' END AS change,
       s.total_amount::DECIMAL(20, 2) AS old_total, s.transaction_count AS old_count,
       f.total_amount AS new_total, f.transaction_count AS new_count,
       (ifnull(new_total, 0) - ifnull(old_total, 0))::DECIMAL(20, 2) AS difference
FROM stored_revenue s
FULL JOIN customer_revenue f USING (customer_id)
WHERE (old_total = new_total AND old_count = new_count) IS NOT TRUE
