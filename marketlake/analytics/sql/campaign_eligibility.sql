WITH offers AS (
    SELECT product_id, campaign_id, discount_percent AS offered_percent,
        try_cast(regexp_extract(start_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE) AS first_day,
        try_cast(regexp_extract(end_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE) AS last_day
    FROM product_campaigns
    JOIN campaigns USING (campaign_id)
    WHERE discount_percent BETWEEN 0 AND 100
)
SELECT order_item_id, campaign_id, offered_percent, discount_percent AS applied_percent,
    coalesce(discount_percent < offered_percent, true) AS missed
FROM $silver_order_items
JOIN offers USING (product_id)
WHERE order_date BETWEEN first_day AND last_day
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY offered_percent DESC, campaign_id) = 1
