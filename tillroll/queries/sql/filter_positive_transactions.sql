SELECT *
FROM filter_valid_dates
WHERE quantity > 0 AND amount > 0
