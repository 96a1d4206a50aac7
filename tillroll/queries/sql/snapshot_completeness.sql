WITH snapshots AS (
    SELECT a.snapshot_date, count(*) AS customers,
           count(*) FILTER (a.total_amount < b.total_amount) AS lowered_totals
    FROM revenue_archive a
    ASOF LEFT JOIN revenue_archive b
        ON b.customer_id = a.customer_id AND a.snapshot_date > b.snapshot_date
    GROUP BY ALL
)
SELECT s.snapshot_date, customers, count(DISTINCT customer_id) AS expected_customers,
       expected_customers - customers AS missing_customers, lowered_totals,
       missing_customers = 0 AS complete
FROM snapshots s
JOIN revenue_archive earlier ON earlier.snapshot_date <= s.snapshot_date
GROUP BY s.snapshot_date, customers, lowered_totals
