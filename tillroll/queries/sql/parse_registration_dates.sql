SELECT customer_id, first_name, last_name, email, registered_on AS registration_date
FROM interpreted_customers
WHERE registered_on IS NOT NULL
