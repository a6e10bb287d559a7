WITH RECURSIVE accounts AS (
    SELECT seller_id, CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) END AS address,
        nullif(regexp_replace(contact_phone, '[^0-9]', '', 'g'), '') AS phone
    FROM $silver_sellers
),
links AS (
    SELECT one.seller_id, other.seller_id AS linked FROM accounts one JOIN accounts other USING (address)
    UNION
    SELECT one.seller_id, other.seller_id FROM accounts one JOIN accounts other USING (phone)
),
reached (seller_id, origin) AS (
    SELECT seller_id, seller_id FROM accounts
    UNION
    SELECT linked, origin FROM reached JOIN links USING (seller_id) WHERE origin < linked
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT seller_id, min(origin) AS group_id FROM reached GROUP BY seller_id)
