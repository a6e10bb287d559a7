WITH claims AS (SELECT order_item_id, max(product_campaign_id) AS product_campaign_id FROM order_items GROUP BY ALL),
enrolments AS (SELECT product_campaign_id, max(campaign_id) AS campaign_id FROM product_campaigns GROUP BY ALL),
reached AS (
    SELECT * FROM $silver_order_items JOIN claims USING (order_item_id) JOIN enrolments USING (product_campaign_id)
)
SELECT campaign_id, campaign_name, count(order_item_id) AS item_count,
    count(*) FILTER (item_status = 'Refunded') AS refunded_items,
    CAST(coalesce(sum(line_total) FILTER (item_status = 'Completed'), 0) AS DOUBLE) AS completed_sales,
    CAST(coalesce(
        sum(quantity * (CAST(unit_price AS DECIMAL(38, 2)) - unit_price_after_discount))
            FILTER (item_status = 'Completed'),
        0
    ) AS DOUBLE) AS discount_given
FROM (SELECT campaign_id, max(campaign_name) AS campaign_name FROM campaigns WHERE campaign_id IS NOT NULL GROUP BY ALL)
LEFT JOIN reached USING (campaign_id)
GROUP BY campaign_id, campaign_name
