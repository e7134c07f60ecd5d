SELECT order_id, count(*) AS row_count
FROM order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
ORDER BY row_count DESC, order_id ASC
