SELECT *
FROM dedup_transactions
WHERE quantity > 0 AND amount > 0
