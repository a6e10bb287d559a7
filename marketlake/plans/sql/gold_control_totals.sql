SELECT report, count(overview.report) AS row_count,
    CAST(coalesce(sum(CAST(measure AS DECIMAL(38, 2))), 0) AS DOUBLE) AS measure_total
FROM (
    VALUES ('daily_sales'), ('commission_by_product'), ('completed_orders_by_city'), ('high_return_products'),
        ('below_average_sellers')
) reports (report)
LEFT JOIN $gold_overview overview USING (report)
GROUP BY report
