-- The profile of a table that the enclosing statement names "profiled".
SELECT column_name, count(cells.column_name) AS row_count, count(nullif(cell, '')) AS filled_count,
    count(DISTINCT nullif(cell, '')) AS distinct_count
FROM (SELECT count(COLUMNS(*)) FROM profiled) UNPIVOT (not_null FOR column_name IN (COLUMNS(*))) names
LEFT JOIN (
    SELECT *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM profiled) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
) cells USING (column_name)
GROUP BY column_name
