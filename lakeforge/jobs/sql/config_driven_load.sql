WITH orders AS (
  SELECT * FROM shop_orders WHERE updated_at >= TIMESTAMP '2022-03-01' AND updated_at < TIMESTAMP '2022-07-01'
), items AS (
  SELECT * FROM order_items WHERE shipping_limit_date >= TIMESTAMP '2022-01-01' AND shipping_limit_date < TIMESTAMP '2022-07-01'
), accounts AS (
  SELECT customer_id, updated_at, ingested_at, is_deleted, customer_unique_id,
         CASE WHEN regexp_full_match(trim(customer_zip_code_prefix, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{1,5}')
              THEN lpad(trim(customer_zip_code_prefix, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 5, '0') END AS zip,
         nullif(trim(customer_city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS city,
         upper(nullif(trim(customer_state, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')) AS state
  FROM buyers WHERE updated_at >= TIMESTAMP '2022-02-14' AND updated_at < TIMESTAMP '2022-07-01'
), steps AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY ingested_at DESC) AS rn
                 FROM accounts) WHERE rn = 1
), prev AS (
  SELECT *, lag(is_deleted) OVER w AS p_del, lag(customer_unique_id) OVER w AS p_uid, lag(zip) OVER w AS p_zip,
         lag(city) OVER w AS p_city, lag(state) OVER w AS p_state
  FROM steps WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
), versions AS (
  SELECT * FROM prev
  WHERE NOT is_deleted AND (p_del IS NULL OR p_del OR p_uid IS DISTINCT FROM customer_unique_id
        OR p_zip IS DISTINCT FROM zip OR p_city IS DISTINCT FROM city OR p_state IS DISTINCT FROM state)
), sellers AS (
  SELECT * FROM merchants WHERE updated_at >= TIMESTAMP '2022-02-01' AND updated_at < TIMESTAMP '2022-07-01'
), prods AS (
  SELECT * FROM products WHERE updated_at < TIMESTAMP '2022-07-01'
), counts AS (
  SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM orders) AS raw_rows,
         (SELECT count(DISTINCT order_id) FROM orders) AS silver_rows
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM items),
         (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM items))
  UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments),
         (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments))
  UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews),
         (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM order_reviews))
  UNION ALL SELECT 'buyers', (SELECT count(*) FROM accounts), (SELECT count(*) FROM versions)
  UNION ALL SELECT 'merchants', (SELECT count(*) FROM sellers), (SELECT count(DISTINCT seller_id) FROM sellers)
  UNION ALL SELECT 'products', (SELECT count(*) FROM prods), (SELECT count(DISTINCT product_id) FROM prods)
  UNION ALL SELECT 'geolocation', (SELECT count(*) FROM geolocation), (SELECT count(*) FROM geolocation)
  UNION ALL SELECT 'category_names', (SELECT count(*) FROM category_names), (SELECT count(*) FROM category_names)
)
SELECT c.table_name, l.load_type, 'succeeded' AS status, c.raw_rows, c.silver_rows, CAST(NULL AS VARCHAR) AS error
FROM counts c JOIN load_config l ON c.table_name = l.table_name
