SELECT *
FROM filter_valid_dates
QUALIFY row_number() OVER (
    PARTITION BY customer_id, product_id, transaction_date, amount ORDER BY line_no) = 1
