WITH live AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) AS rn
                 FROM shop_orders) WHERE rn = 1 AND NOT is_deleted AND order_purchase_timestamp IS NOT NULL
), lines AS (
  SELECT order_id, order_item_id, max(seller_id) AS seller_id, max(price) AS price, max(freight_value) AS freight
  FROM order_items GROUP BY 1, 2
)
SELECT l.seller_id, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       count(DISTINCT l.order_id) AS order_count, count(*) AS line_count,
       CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS items_price,
       CAST(sum(CAST(coalesce(l.freight, 0) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS items_freight
FROM lines l JOIN live o ON l.order_id = o.order_id
GROUP BY 1, 2
