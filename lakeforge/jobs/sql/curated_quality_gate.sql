WITH live AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) AS rn
                 FROM shop_orders) WHERE rn = 1 AND NOT is_deleted
), cust AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
                 FROM buyers) WHERE rn = 1 AND NOT is_deleted
), c AS (
  SELECT 'order_id_unique' AS check_name, (SELECT count(*) FROM live) AS checked_rows,
         (SELECT coalesce(sum(n), 0) FROM (SELECT order_id, count(*) AS n FROM live GROUP BY 1 HAVING count(*) > 1)) AS failed_rows
  UNION ALL SELECT 'customer_id_not_null', count(*), count_if(customer_id IS NULL) FROM live
  UNION ALL SELECT 'customer_exists', count(*), count_if(NOT EXISTS (SELECT 1 FROM cust WHERE cust.customer_id = live.customer_id)) FROM live
  UNION ALL SELECT 'approved_after_purchase', count(*), count_if(order_approved_at < order_purchase_timestamp) FROM live
)
SELECT 'b1' AS batch_id, 'live_orders' AS table_name, 'curated' AS layer, check_name, checked_rows,
       CAST(failed_rows AS BIGINT) AS failed_rows, failed_rows = 0 AS passed
FROM c
