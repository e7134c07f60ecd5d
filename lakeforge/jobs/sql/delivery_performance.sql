WITH live AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) AS rn
                 FROM shop_orders) WHERE rn = 1 AND NOT is_deleted
), cust AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
                 FROM buyers) WHERE rn = 1 AND NOT is_deleted
)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, upper(trim(c.customer_state, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS customer_state,
       count(*) AS delivered_orders,
       count_if(o.order_delivered_customer_date <= o.order_estimated_delivery_date) AS on_time_orders,
       avg(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS avg_delivery_days
FROM live o LEFT JOIN cust c ON o.customer_id = c.customer_id
WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2
