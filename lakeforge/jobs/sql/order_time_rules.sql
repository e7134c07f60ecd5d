WITH c AS (
  SELECT 'approved_after_purchase' AS rule_name, count(*) AS checked_rows,
         count_if(order_approved_at < order_purchase_timestamp) AS failed_rows FROM shop_orders
  UNION ALL SELECT 'carrier_after_approval', count(*), count_if(order_delivered_carrier_date < order_approved_at) FROM shop_orders
  UNION ALL SELECT 'delivered_after_carrier', count(*), count_if(order_delivered_customer_date < order_delivered_carrier_date) FROM shop_orders
)
SELECT rule_name, checked_rows, failed_rows, failed_rows = 0 AS passed FROM c
