SELECT category, count(*) AS observations,
       CASE WHEN count(DISTINCT paid) > 1 THEN regr_slope(ln(quantity), ln(paid)) END
           AS elasticity,
       CASE WHEN count(DISTINCT paid) > 1 THEN regr_intercept(ln(quantity), ln(paid)) END
           AS intercept
FROM (
    SELECT category, quantity, (amount * 100)::BIGINT / (quantity * price * 100)::BIGINT AS paid
    FROM transaction_facts
)
WHERE paid BETWEEN 0.5 AND 2
GROUP BY category
