WITH c AS (
  SELECT 'order_id_not_null' AS check_name, count(*) AS checked_rows, count_if(order_id IS NULL) AS failed_rows, 0.0 AS share_limit FROM shop_orders
  UNION ALL SELECT 'purchase_null_share', count(*), count_if(order_purchase_timestamp IS NULL), 0.01 FROM shop_orders
  UNION ALL SELECT 'order_id_format', count(*), count_if(NOT regexp_full_match(order_id, '[0-9a-f]{32}')), 0.0 FROM shop_orders
  UNION ALL SELECT 'status_allowed', count(*), count_if(order_status NOT IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')), 0.0 FROM shop_orders
  UNION ALL SELECT 'change_seq_not_null', count(*), count_if(change_seq IS NULL), 0.0 FROM shop_orders
)
SELECT 'b1' AS batch_id, 'shop_orders' AS table_name, 'raw' AS layer, check_name, checked_rows, failed_rows,
       CASE WHEN check_name = 'purchase_null_share'
            THEN (CASE WHEN checked_rows > 0 THEN failed_rows / checked_rows ELSE 0.0 END) <= share_limit
            ELSE failed_rows = 0 END AS passed
FROM c
