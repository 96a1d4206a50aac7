SELECT (SELECT count(*) FROM orphan_customer_transactions) AS orphaned_customer_transactions,
       (SELECT count(*) FROM orphan_product_transactions) AS orphaned_product_transactions,
       (SELECT count(*) FROM valid_transactions) AS valid_transactions,
       (SELECT count(*) FROM clean_transactions) AS total_transactions
