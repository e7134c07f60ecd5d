WITH months AS (
  SELECT DISTINCT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
)
SELECT 'order_items' AS table_name, m.month, count(*) AS row_count
FROM order_items c JOIN months m ON c.order_id = m.order_id GROUP BY 1, 2
UNION ALL
SELECT 'order_payments', m.month, count(*) FROM order_payments c JOIN months m ON c.order_id = m.order_id GROUP BY 1, 2
UNION ALL
SELECT 'order_reviews', m.month, count(*) FROM order_reviews c JOIN months m ON c.order_id = m.order_id GROUP BY 1, 2
