WITH columns AS (
    SELECT split_part(name, ' ', 1) AS table_name, split_part(name, ' ', 2) AS column_name, cells
    FROM (
        SELECT ifnull(list(COLUMNS('(.*)')::VARCHAR), []) AS "customers \1" FROM raw_customers
        UNION ALL BY NAME
        SELECT ifnull(list(COLUMNS('(.*)')::VARCHAR), []) AS "products \1" FROM raw_products
        UNION ALL BY NAME
        SELECT ifnull(list(COLUMNS('(.*)')::VARCHAR), []) AS "transactions \1"
        FROM (SELECT * EXCLUDE (line_no, received_at) FROM raw_transactions)
    )
    UNPIVOT (cells FOR name IN (COLUMNS(*)))
),
frequencies AS (
    SELECT table_name, column_name, value, count(*) AS frequency
    FROM (SELECT table_name, column_name, unnest(cells) AS value FROM columns)
    WHERE value NOT IN (FROM missing_markers)
    GROUP BY ALL
)
SELECT table_name, column_name, row_count,
       (row_count - ifnull(sum(frequency), 0))::BIGINT AS missing_count,
       count(value) AS distinct_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value,
       ifnull(max(frequency), 0) AS top_count
FROM (SELECT table_name, column_name, len(cells) AS row_count FROM columns)
LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
