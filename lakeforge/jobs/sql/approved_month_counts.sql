SELECT strftime(order_approved_at, '%Y-%m') AS month, count(DISTINCT order_id) AS order_count
FROM shop_orders
WHERE order_approved_at IS NOT NULL
GROUP BY 1
ORDER BY 1
