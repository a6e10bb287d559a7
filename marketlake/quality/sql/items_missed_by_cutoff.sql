WITH offered AS (
    SELECT order_item_id, $last_stored_day AS mark_date,
        try_cast(regexp_extract(order_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE) AS day,
        EXISTS (SELECT 1 FROM order_items WHERE order_item_id IS NOT DISTINCT FROM later.order_item_id)
            AS already_stored
    FROM order_items_later later
)
SELECT
    CASE
        WHEN day IS NULL THEN 'undated'
        WHEN day < mark_date THEN 'before_mark'
        WHEN day = mark_date THEN 'on_mark'
        ELSE 'after_mark'
    END AS timing,
    already_stored, count(*) AS offered_rows, count(DISTINCT order_item_id) AS distinct_items, mark_date
FROM offered
GROUP BY ALL
