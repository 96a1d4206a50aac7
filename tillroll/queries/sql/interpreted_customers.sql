-- Every raw customer with what each cleaning rule makes of it.
SELECT *,
       regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?') IS TRUE
           AS has_valid_email,
       CASE WHEN first_name NOT IN (FROM missing_markers) THEN first_name ELSE 'Unknown' END
           AS filled_first_name,
       CASE WHEN last_name NOT IN (FROM missing_markers) THEN last_name ELSE 'Unknown' END
           AS filled_last_name,
       CASE WHEN regexp_full_match(
                     registration_date, '\d{4}-\d{1,2}-\d{1,2}([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
                 AND registration_date NOT LIKE '0000%'
            THEN try_cast(regexp_extract(registration_date, '^[\d-]+') AS DATE) END AS registered_on
FROM raw_customers
