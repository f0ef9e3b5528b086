-- Orders of the four months up to the run date naming exactly one distinct non-NULL SKU.
SELECT order_id, min(sku) AS sku
FROM (
    SELECT DISTINCT order_id, sku
    FROM shipping_lines
    WHERE order_date BETWEEN DATE '2025-02-16' AND DATE '2025-06-16' AND sku IS NOT NULL
)
GROUP BY order_id
HAVING count(*) = 1
