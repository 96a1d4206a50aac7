SELECT customer_id, first_name, last_name, email, registration_date
FROM interpreted_customers
WHERE has_valid_email
