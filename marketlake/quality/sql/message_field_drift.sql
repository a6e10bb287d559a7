WITH fields AS (
    SELECT msg_time, field.key AS field_name,
        CASE
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(field.type)
            ELSE 'number'
        END AS json_type
    FROM $message_objects, LATERAL json_each(body) field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY msg_offset, field.key)
)
SELECT field_name, json_type, count(*) AS messages, make_timestamp(min(epoch_us(msg_time))) AS first_seen,
    make_timestamp(max(epoch_us(msg_time))) AS last_seen,
    field_name IN (SELECT column_name FROM (DESCRIBE order_items)) AS in_schema
FROM fields
GROUP BY field_name, json_type
