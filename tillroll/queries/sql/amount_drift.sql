WITH sides AS (
    SELECT category, date_trunc('month', transaction_date) + to_months(shift) AS start,
           amount, shift
    FROM (SELECT *, unnest([0, 1]) AS shift FROM transaction_facts)
),
cumulative AS (
    SELECT category, start,
           count(*) FILTER (shift = 0) OVER (PARTITION BY category, start) AS row_count,
           count(*) FILTER (shift = 1) OVER (PARTITION BY category, start) AS previous_row_count,
           count(*) FILTER (shift = 0) OVER up_to AS at_most,
           count(*) FILTER (shift = 1) OVER up_to AS previous_at_most
    FROM sides
    WINDOW up_to AS (PARTITION BY category, start ORDER BY amount)
)
SELECT category, strftime(start, '%Y-%m') AS month, row_count, previous_row_count,
       max(abs(at_most / row_count - previous_at_most / previous_row_count)) AS distance
FROM cumulative
WHERE row_count > 0 AND previous_row_count > 0
GROUP BY ALL
