WITH RECURSIVE passes AS (
    SELECT line_no, category, amount, (amount * 100)::HUGEINT AS x, 0 AS pass_no, false AS removed
    FROM transaction_facts
    UNION ALL
    SELECT line_no, category, amount, x, pass_no + 1,
           (n * x - s) * (n * x - s) > 9 * (n * q - s * s)
    FROM (
        SELECT *, count(*) OVER kept AS n, sum(x) OVER kept AS s, sum(x * x) OVER kept AS q
        FROM passes
        WHERE NOT removed AND pass_no < 5
        WINDOW kept AS (PARTITION BY category)
    )
)
SELECT line_no, category, amount, pass_no AS removed_in_round
FROM passes
WHERE removed
