-- The revenue table after fresh revenue has been upserted into the stored one.
SELECT * FROM customer_revenue
UNION ALL
SELECT * FROM stored_revenue ANTI JOIN customer_revenue USING (customer_id)
