WITH RECURSIVE links AS MATERIALIZED (
    SELECT source, target, count(*) AS weight,
           count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (
        SELECT product_id AS target,
               lag(product_id) OVER (PARTITION BY customer_id ORDER BY transaction_date, line_no)
                   AS source
        FROM valid_transactions
    )
    WHERE source <> target
    GROUP BY source, target
),
scores AS (
    SELECT product_id, product_id NOT IN (SELECT source FROM links) AS dead_end,
           1 / count(*) OVER () AS score, 0 AS iteration
    FROM (SELECT DISTINCT product_id FROM valid_transactions)
    UNION ALL
    SELECT product_id, dead_end,
           (0.15 + 0.85 * sum(score * dead_end::INT) OVER ()) / count(*) OVER ()
               + 0.85 * ifnull(received, 0),
           iteration + 1
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score * share) AS received
        FROM links
        JOIN scores ON product_id = source
        GROUP BY target
    ) ON target = product_id
    WHERE iteration < 20
)
SELECT product_id,
       (SELECT ifnull(sum(weight), 0)::BIGINT FROM links WHERE target = product_id)
           AS incoming_weight,
       score
FROM scores
WHERE iteration = 20
