-- The archive's dates in order, each with the next.
SELECT snapshot_date, row_number() OVER in_order AS snapshot_no,
       lead(snapshot_date) OVER in_order AS next_date
FROM (SELECT DISTINCT snapshot_date FROM revenue_archive)
WINDOW in_order AS (ORDER BY snapshot_date)
