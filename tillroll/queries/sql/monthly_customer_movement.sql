WITH active AS (
    SELECT *, min(start) OVER (PARTITION BY customer_id) AS first_start
    FROM (
        SELECT customer_id, date_trunc('month', transaction_date) AS start, sum(amount) AS spent
        FROM valid_transactions
        GROUP BY ALL
    )
)
SELECT strftime(coalesce(this.start, past.start + INTERVAL 1 MONTH), '%Y-%m') AS month,
       CASE WHEN this.start IS NULL THEN 'lapsed'
            WHEN this.start = this.first_start THEN 'new'
            WHEN past.start IS NULL THEN 'returned'
            ELSE 'retained' END AS movement,
       count(*) AS customers,
       ifnull(sum(this.spent), 0)::DECIMAL(20, 2) AS revenue,
       ifnull(sum(past.spent), 0)::DECIMAL(20, 2) AS previous_revenue
FROM active this
FULL JOIN active past
    ON past.customer_id = this.customer_id AND past.start + INTERVAL 1 MONTH = this.start
WHERE this.start IS NOT NULL OR past.start < (SELECT max(start) FROM active)
GROUP BY ALL
