SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       count(*) AS row_count
FROM shop_orders
GROUP BY 1, 2
ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST
LIMIT 40
