SELECT 'order_id' AS column_name, count(DISTINCT order_id) AS distinct_count FROM order_items
UNION ALL SELECT 'product_id', count(DISTINCT product_id) FROM order_items
UNION ALL SELECT 'seller_id', count(DISTINCT seller_id) FROM order_items
