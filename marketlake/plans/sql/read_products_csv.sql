SELECT fields[1] AS product_id, fields[2] AS product_name, fields[3] AS category, fields[4] AS seller_id,
    fields[5] AS created_at
FROM $csv_records
WHERE entity = 'products' AND line_no <> 1
