WITH outcomes AS (
    SELECT 'customer' AS party_type, customer_id AS party_id, order_id, item_status
    FROM $silver_order_items JOIN $silver_customers USING (customer_id)
    UNION ALL
    SELECT 'seller', seller_id, order_id, item_status FROM $items_with_seller
),
per_order AS (
    SELECT party_type, party_id, order_id, avg(CAST(item_status = 'Refunded' AS INTEGER)) AS refunds,
        avg(CAST(item_status = 'Cancelled' AS INTEGER)) AS cancellations
    FROM outcomes
    WHERE item_status IN ('Completed', 'Refunded', 'Cancelled')
    GROUP BY ALL
),
signals AS (
    SELECT *, avg(part) OVER (PARTITION BY party_type, signal) AS usual_share
    FROM per_order UNPIVOT (part FOR signal IN (refunds, cancellations))
),
per_party AS (
    SELECT party_type, party_id, count(*) AS order_count, signal, avg(part) AS share, usual_share
    FROM signals
    GROUP BY ALL
    HAVING share >= 2 * usual_share AND share > 0
)
SELECT *, order_count * (
        share * log10(share / usual_share) + if(share < 1, (1 - share) * log10((1 - share) / (1 - usual_share)), 0)
    ) AS surprise
FROM per_party
WHERE surprise >= 3
