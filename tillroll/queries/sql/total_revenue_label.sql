SELECT 'Total Revenue: $' || sum(amount) AS summary
FROM valid_transactions
