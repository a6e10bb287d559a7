SELECT *
FROM order_items_later
WHERE try_cast(regexp_extract(order_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE)
        >= coalesce($last_stored_day, DATE '-infinity')
    OR NOT EXISTS (SELECT 1 FROM order_items)
