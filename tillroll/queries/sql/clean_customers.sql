SELECT customer_id, filled_first_name AS first_name, filled_last_name AS last_name, email,
       registered_on AS registration_date
FROM interpreted_customers
WHERE has_valid_email AND registered_on IS NOT NULL
