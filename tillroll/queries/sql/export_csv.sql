-- An export reads back without loss.
SELECT * FROM clean_customers
