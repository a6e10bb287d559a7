WITH typed AS (
    SELECT * EXCLUDE (province, fbs_standard) REPLACE (
        try_cast(regexp_extract(join_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE) AS join_date
    )
    FROM sellers
    WHERE seller_id IS NOT NULL
)
SELECT *
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY seller_id
    ORDER BY shop_name DESC, seller_type DESC, email DESC, contact_phone DESC, city DESC, join_date DESC,
        status DESC, use_logistics DESC, warehouse DESC
) = 1
