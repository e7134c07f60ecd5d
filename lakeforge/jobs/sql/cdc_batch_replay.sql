SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       updated_at, change_seq
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) AS rn
      FROM shop_orders)
WHERE rn = 1 AND NOT is_deleted
