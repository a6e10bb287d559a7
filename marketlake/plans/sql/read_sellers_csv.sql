SELECT fields[1] AS seller_id, fields[2] AS shop_name, fields[3] AS seller_type, fields[4] AS email,
    fields[5] AS contact_phone, fields[6] AS province, fields[7] AS city, fields[8] AS join_date,
    fields[9] AS status, fields[10] AS fbs_standard,
    try_cast(regexp_extract(fields[11], '^[+-]?\d+\z') AS INTEGER) AS use_logistics,
    try_cast(regexp_extract(fields[12], '^[+-]?\d+\z') AS INTEGER) AS warehouse
FROM $csv_records
WHERE entity = 'sellers' AND line_no <> 1
