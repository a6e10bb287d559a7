WITH earlier AS $silver_customers,
later AS $later_customers
SELECT *, DATE '2025-09-30' AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM (SELECT * FROM earlier INTERSECT SELECT * FROM later)
UNION ALL SELECT *, DATE '2025-09-30', DATE '2025-12-31' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
UNION ALL SELECT *, DATE '2025-12-31', NULL FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
