WITH dates AS (
    SELECT line_no, transaction_date AS value, received_at::DATE AS arrival,
           unnest(range(5)) AS rank,
           unnest(['outer_blanks', 'time_of_day', 'no_separators', 'month_first', 'day_first'])
               AS defect,
           unnest([
               regexp_replace(value, '^[[:space:]]*(.*?)[[:space:]]*$', '\1'),
               regexp_replace(value, '[ T]\d\d:\d\d(:\d\d)?$', ''),
               regexp_replace(value, '^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3'),
               regexp_replace(value, '^(\d+)/(\d+)/(\d+)$', '\3-\1-\2'),
               regexp_replace(value, '^(\d+)[/.](\d+)[/.](\d+)$', '\3-\2-\1')
           ]) AS rewritten
    FROM raw_transactions
    ANTI JOIN filter_valid_dates USING (line_no)
)
SELECT line_no, 'transaction_date' AS column_name, value, defect, reading::VARCHAR AS suggestion
FROM (SELECT *, try_cast(rewritten AS DATE) AS reading FROM dates)
WHERE regexp_full_match(rewritten, '\d{4}-\d\d?-\d\d?') AND reading >= DATE '0001-01-01'
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY abs(reading - arrival), rank) = 1
UNION ALL
SELECT line_no, 'quantity', quantity, 'number_word',
       list_position(
           ['one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine', 'ten'],
           lower(trim(quantity, ' ')))::VARCHAR AS suggestion
FROM raw_transactions
WHERE suggestion IS NOT NULL
UNION ALL
SELECT line_no, 'amount', amount, if(contains(amount, ','), 'decimal_comma', 'currency_sign'),
       try_cast(replace(regexp_extract(amount, '\d.*'), ',', '.') AS DECIMAL(10, 2))::VARCHAR
           AS suggestion
FROM raw_transactions
WHERE regexp_full_match(amount, '\p{Sc} ?\d+(\.\d+)?|\d+,\d\d?') AND suggestion IS NOT NULL
