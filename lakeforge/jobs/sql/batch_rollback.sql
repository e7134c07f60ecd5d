WITH before AS (
  SELECT 'live_orders' AS table_name, order_id AS record_id, hash(t) AS content
  FROM (SELECT * EXCLUDE (ingested_at) FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) = 1) t WHERE true AND NOT is_deleted
  UNION ALL
  SELECT 'current_customers' AS table_name, customer_id AS record_id, hash(t) AS content
  FROM (SELECT * EXCLUDE (ingested_at) FROM buyers
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) = 1) t WHERE true
  UNION ALL
  SELECT 'current_sellers' AS table_name, seller_id AS record_id, hash(t) AS content
  FROM (SELECT * EXCLUDE (ingested_at) FROM merchants
        QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC, ingested_at DESC) = 1) t WHERE true
), after AS (
  SELECT 'live_orders' AS table_name, order_id AS record_id, hash(t) AS content
  FROM (SELECT * EXCLUDE (ingested_at) FROM shop_orders WHERE CAST(ingested_at AS DATE) NOT BETWEEN DATE '2021-11-20' AND DATE '2021-12-10'
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) = 1) t WHERE true AND NOT is_deleted
  UNION ALL
  SELECT 'current_customers' AS table_name, customer_id AS record_id, hash(t) AS content
  FROM (SELECT * EXCLUDE (ingested_at) FROM buyers WHERE CAST(ingested_at AS DATE) NOT BETWEEN DATE '2021-11-20' AND DATE '2021-12-10'
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) = 1) t WHERE true
  UNION ALL
  SELECT 'current_sellers' AS table_name, seller_id AS record_id, hash(t) AS content
  FROM (SELECT * EXCLUDE (ingested_at) FROM merchants WHERE CAST(ingested_at AS DATE) NOT BETWEEN DATE '2021-11-20' AND DATE '2021-12-10'
        QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC, ingested_at DESC) = 1) t WHERE true
)
SELECT table_name, record_id,
       CASE WHEN a.content IS NULL THEN 'removed' WHEN b.content IS NULL THEN 'restored' ELSE 'reverted' END AS effect
FROM before b FULL JOIN after a USING (table_name, record_id)
WHERE a.content IS DISTINCT FROM b.content
