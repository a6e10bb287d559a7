WITH RECURSIVE lines AS $basket_lines,
baskets AS (SELECT count(DISTINCT order_id) AS n FROM lines),
occurrences (order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM lines
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id) AS longer
    FROM occurrences
    JOIN lines USING (order_id)
    WHERE product_id > product_ids[-1] AND len(product_ids) < 4
    QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT greatest(5, n / 10000) FROM baskets)
)
SELECT product_ids, CAST(len(product_ids) AS INTEGER) AS set_size, count(*) AS order_count,
    count(*) / (SELECT n FROM baskets) AS support
FROM occurrences
WHERE len(product_ids) > 1
GROUP BY product_ids
