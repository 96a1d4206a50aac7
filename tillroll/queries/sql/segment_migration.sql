SELECT step.snapshot_date AS from_date, step.next_date AS to_date,
       CASE WHEN a.total_amount >= 200 THEN 'High Value'
            WHEN a.total_amount >= 100 THEN 'Medium Value'
            WHEN a.total_amount < 100 THEN 'Low Value'
            ELSE 'Absent' END AS from_segment,
       CASE WHEN b.total_amount >= 200 THEN 'High Value'
            WHEN b.total_amount >= 100 THEN 'Medium Value'
            WHEN b.total_amount < 100 THEN 'Low Value'
            ELSE 'Absent' END AS to_segment,
       count(*) AS customers,
       sum(ifnull(b.total_amount, 0) - ifnull(a.total_amount, 0))::DECIMAL(20, 2) AS revenue_change
FROM (
    SELECT DISTINCT d.snapshot_date, d.next_date, r.customer_id
    FROM snapshot_dates d
    JOIN revenue_archive r ON r.snapshot_date BETWEEN d.snapshot_date AND d.next_date
) step
LEFT JOIN revenue_archive a
    ON a.customer_id = step.customer_id AND a.snapshot_date = step.snapshot_date
LEFT JOIN revenue_archive b
    ON b.customer_id = step.customer_id AND b.snapshot_date = step.next_date
GROUP BY ALL
