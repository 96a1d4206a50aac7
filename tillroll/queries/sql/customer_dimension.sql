-- Each customer id with its earliest registration.
SELECT customer_id, min(registration_date) AS registration_date
FROM clean_customers
WHERE customer_id IS NOT NULL
GROUP BY ALL
