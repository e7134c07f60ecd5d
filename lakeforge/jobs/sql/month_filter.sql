SELECT *
FROM shop_orders
WHERE order_purchase_timestamp >= TIMESTAMP '2021-11-01 00:00:00'
  AND order_purchase_timestamp < TIMESTAMP '2021-12-01 00:00:00'
