WITH orders AS (
WITH live AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) AS rn
                 FROM shop_orders) WHERE rn = 1 AND NOT is_deleted
), cust AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
                 FROM buyers) WHERE rn = 1 AND NOT is_deleted
), lines AS (
  SELECT order_id, order_item_id, max(price) AS price, max(freight_value) AS freight, max(seller_id) AS seller_id
  FROM order_items GROUP BY 1, 2
), items AS (
  SELECT order_id, count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
         CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS items_price,
         CAST(sum(CAST(coalesce(freight, 0) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS items_freight
  FROM lines GROUP BY 1
), pays AS (
  SELECT order_id, CAST(sum(CAST(v AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS payments_total
  FROM (SELECT order_id, payment_sequential, max(payment_value) AS v FROM order_payments GROUP BY 1, 2)
  GROUP BY 1
), revs AS (
  SELECT order_id, avg(s) AS review_score_avg
  FROM (SELECT review_id, order_id, max(review_score) AS s FROM order_reviews GROUP BY 1, 2)
  GROUP BY 1
)
SELECT o.order_id, o.customer_id, lower(trim(o.order_status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS order_status,
       o.order_purchase_timestamp, o.order_delivered_customer_date,
       c.customer_unique_id, upper(trim(c.customer_state, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS customer_state,
       coalesce(i.item_count, 0) AS item_count, coalesce(i.seller_count, 0) AS seller_count,
       i.items_price, i.items_freight, p.payments_total, r.review_score_avg
FROM live o
LEFT JOIN cust c ON o.customer_id = c.customer_id
LEFT JOIN items i ON o.order_id = i.order_id
LEFT JOIN pays p ON o.order_id = p.order_id
LEFT JOIN revs r ON o.order_id = r.order_id
), people AS (
  SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase_at, count(*) AS order_count,
         CAST(sum(coalesce(payments_total, 0)) AS DECIMAL(18,2)) AS spent
  FROM orders WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase_at) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS spending_score
FROM people
