SELECT line_no, transaction_id,
       first_value(line_no) OVER purchase AS first_line_no,
       first_value(transaction_id) OVER purchase AS first_transaction_id,
       count(*) OVER purchase AS copies,
       quantity IS DISTINCT FROM first_value(quantity) OVER purchase AS quantity_differs,
       is_sale AND NOT first_value(is_sale) OVER purchase AS sale_lost
FROM (SELECT *, coalesce(quantity > 0 AND amount > 0, false) AS is_sale FROM filter_valid_dates)
WINDOW purchase AS (
    PARTITION BY customer_id, product_id, transaction_date, amount ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY line_no <> first_line_no
