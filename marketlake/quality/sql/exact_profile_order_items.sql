SELECT order_month, column_name, count(*) AS row_count, count(*) - count(nullif(cell, '')) AS missing_count,
    count(DISTINCT nullif(cell, '')) AS distinct_count
FROM (
    SELECT CAST(COLUMNS(*) AS VARCHAR),
        CAST(date_trunc('month', try_cast(regexp_extract(order_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE))
            AS DATE) AS order_month
    FROM order_items
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (order_month))))
GROUP BY order_month, column_name
