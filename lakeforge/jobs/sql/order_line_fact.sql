WITH live AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) AS rn
                 FROM shop_orders) WHERE rn = 1 AND NOT is_deleted
), customers_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY ingested_at DESC) AS rn FROM buyers) WHERE rn = 1
), customers_steps AS (
  SELECT *, NOT is_deleted AND (coalesce(lag(is_deleted) OVER w, true) OR lag(customer_unique_id) OVER w IS DISTINCT FROM customer_unique_id OR lag(customer_zip_code_prefix) OVER w IS DISTINCT FROM customer_zip_code_prefix OR lag(customer_city) OVER w IS DISTINCT FROM customer_city OR lag(customer_state) OVER w IS DISTINCT FROM customer_state) AS opens
  FROM customers_rows WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
), customers AS (
  SELECT *, row_number() OVER w AS version, lead(updated_at) OVER w AS next_from
  FROM customers_steps WHERE opens WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
), sellers_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seller_id, updated_at ORDER BY ingested_at DESC) AS rn FROM merchants) WHERE rn = 1
), sellers_steps AS (
  SELECT *, NOT is_deleted AND (coalesce(lag(is_deleted) OVER w, true) OR lag(seller_zip_code_prefix) OVER w IS DISTINCT FROM seller_zip_code_prefix OR lag(seller_city) OVER w IS DISTINCT FROM seller_city OR lag(seller_state) OVER w IS DISTINCT FROM seller_state) AS opens
  FROM sellers_rows WINDOW w AS (PARTITION BY seller_id ORDER BY updated_at)
), sellers AS (
  SELECT *, row_number() OVER w AS version, lead(updated_at) OVER w AS next_from
  FROM sellers_steps WHERE opens WINDOW w AS (PARTITION BY seller_id ORDER BY updated_at)
), lines AS (
  SELECT order_id, order_item_id, max(product_id) AS product_id, max(seller_id) AS seller_id, max(price) AS price,
         max(freight_value) AS freight_value
  FROM order_items GROUP BY 1, 2
), facts AS (
  SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, o.customer_id,
         lower(nullif(trim(o.order_status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')) AS order_status,
         o.order_purchase_timestamp AS purchased_at, o.order_delivered_customer_date AS delivered_at,
         CAST(l.price AS DECIMAL(18,2)) AS price, CAST(l.freight_value AS DECIMAL(18,2)) AS freight_value,
         c.customer_unique_id,
         CASE WHEN regexp_full_match(trim(c.customer_zip_code_prefix, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{1,5}') THEN lpad(trim(c.customer_zip_code_prefix, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 5, '0') END AS customer_zip_code_prefix,
         upper(nullif(trim(c.customer_state, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')) AS customer_state,
         CASE WHEN regexp_full_match(trim(s.seller_zip_code_prefix, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{1,5}') THEN lpad(trim(s.seller_zip_code_prefix, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 5, '0') END AS seller_zip_code_prefix,
         upper(nullif(trim(s.seller_state, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')) AS seller_state
  FROM lines l JOIN live o ON l.order_id = o.order_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id
       AND ((c.version = 1 OR o.order_purchase_timestamp >= c.updated_at) AND (c.next_from IS NULL OR o.order_purchase_timestamp < c.next_from OR (o.order_purchase_timestamp IS NULL AND c.version = 1)))
  LEFT JOIN sellers s ON s.seller_id = l.seller_id
       AND ((s.version = 1 OR o.order_purchase_timestamp >= s.updated_at) AND (s.next_from IS NULL OR o.order_purchase_timestamp < s.next_from OR (o.order_purchase_timestamp IS NULL AND s.version = 1)))
)
SELECT * FROM facts
