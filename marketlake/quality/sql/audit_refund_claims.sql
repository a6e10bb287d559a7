WITH typed AS (
    SELECT claim_id, order_item_id,
        try_cast(regexp_extract(claim_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE) AS claim_date
    FROM refund_claims
    WHERE claim_id IS NOT NULL AND lower(trim(decision, ' ')) = 'granted'
),
granted AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY order_item_id DESC, claim_date DESC) = 1
)
SELECT claim_id, granted.order_item_id, customer_id, claim_date,
    CASE
        WHEN items.order_item_id IS NULL THEN 'unknown_item'
        WHEN item_status = 'Refunded' THEN 'already_refunded'
        WHEN item_status = 'Cancelled' THEN 'cancelled_item'
        WHEN claim_date < order_date THEN 'before_order'
        WHEN row_number() OVER (
            PARTITION BY granted.order_item_id ORDER BY coalesce(claim_date < order_date, false), claim_date, claim_id
        ) > 1 THEN 'repeated_claim'
    END AS finding,
    CAST(line_total AS DOUBLE) AS line_total
FROM granted LEFT JOIN $silver_order_items AS items ON items.order_item_id = granted.order_item_id
QUALIFY finding IS NOT NULL
