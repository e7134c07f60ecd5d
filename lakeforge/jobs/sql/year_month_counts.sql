SELECT * FROM (
  SELECT 'shop_orders' AS source, CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
         CAST(month(order_purchase_timestamp) AS INTEGER) AS month, count(*) AS row_count
  FROM shop_orders GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'order_items', CAST(year(shipping_limit_date) AS INTEGER),
         CAST(month(shipping_limit_date) AS INTEGER), count(*)
  FROM order_items GROUP BY 1, 2, 3
)
ORDER BY source, year ASC NULLS FIRST, month ASC NULLS FIRST
