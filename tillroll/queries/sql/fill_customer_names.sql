SELECT customer_id, filled_first_name AS first_name, filled_last_name AS last_name, email,
       registration_date
FROM interpreted_customers
