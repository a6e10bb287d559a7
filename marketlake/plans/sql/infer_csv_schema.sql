WITH cells AS (
    SELECT entity, file_name, line_no, unnest(fields) AS cell, generate_subscripts(fields, 1) AS column_position
    FROM $csv_records
),
headers AS (
    SELECT entity, column_position, cell AS column_name
    FROM cells
    WHERE line_no = 1
    QUALIFY file_name = min(file_name) OVER (PARTITION BY entity)
),
filled AS (
    SELECT entity, column_position, cell, try_cast(cell[1:10] AS DATE) IS NOT NULL AS real_day
    FROM cells
    WHERE line_no <> 1 AND cell IS NOT NULL
)
SELECT entity, CAST(column_position AS INTEGER) AS column_position, column_name, count(cell) AS filled_count,
    CASE
        WHEN bool_and(regexp_full_match(cell, '-?(0|[1-9]\d{0,17})')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '-?(0|[1-9]\d{0,17})(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
        WHEN bool_and(real_day AND regexp_full_match(cell, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN bool_and(real_day AND regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'))
            THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM headers
LEFT JOIN filled USING (entity, column_position)
GROUP BY entity, column_position, column_name
