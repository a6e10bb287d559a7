WITH typed AS (
    SELECT customer_id, full_name, city,
        try_cast(regexp_extract(dob, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE) AS dob,
        try_cast(regexp_extract(registration_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE)
            AS registration_date
    FROM customers
    WHERE customer_id IS NOT NULL
)
SELECT *
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY full_name DESC, city DESC, dob DESC, registration_date DESC
) = 1
