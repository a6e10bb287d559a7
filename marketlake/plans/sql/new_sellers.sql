SELECT * FROM $read_sellers_csv offered
WHERE NOT EXISTS (SELECT 1 FROM sellers WHERE seller_id IS NOT DISTINCT FROM offered.seller_id)
