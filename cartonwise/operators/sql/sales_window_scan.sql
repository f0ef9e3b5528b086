-- Sales rows from midnight four months before the run date on.
SELECT tracking, parent_sku, sales_status, total_sales, total_cost
FROM sales_facts
WHERE order_ts >= TIMESTAMP '2025-02-16 00:00:00'
