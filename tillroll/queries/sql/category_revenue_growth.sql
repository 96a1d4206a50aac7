WITH totals AS (
    SELECT category, month, date_trunc('month', transaction_date) AS start, sum(amount) AS revenue
    FROM transaction_facts
    GROUP BY ALL
)
SELECT t.category, t.month, t.revenue::DECIMAL(20, 2) AS revenue,
       (t.revenue - m.revenue)::DOUBLE / m.revenue AS month_growth,
       (t.revenue - y.revenue)::DOUBLE / y.revenue AS year_growth,
       (sum(t.revenue) OVER (PARTITION BY t.category, year(t.start) ORDER BY t.start))
           ::DECIMAL(20, 2) AS year_to_date,
       t.revenue::DOUBLE / sum(t.revenue) OVER (PARTITION BY t.month) AS month_share
FROM totals t
LEFT JOIN totals m ON m.category = t.category AND m.start = t.start - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.category = t.category AND y.start = t.start - INTERVAL 1 YEAR
