WITH reviews AS (
WITH bronze AS (
WITH t AS (
  SELECT review_id, order_id, review_score,
         nullif(trim(review_comment_title, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS review_comment_title,
         nullif(trim(review_comment_message, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS review_comment_message,
         trim(review_creation_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS c, trim(review_answer_timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS a
  FROM order_reviews
)
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       CASE WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(c, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN try_strptime(c, '%Y-%m-%d') END AS review_created_at,
       CASE WHEN regexp_full_match(a, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(a, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(a, '\d{4}-\d{2}-\d{2}') THEN try_strptime(a, '%Y-%m-%d') END AS review_answered_at
FROM t
)
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_created_at, review_answered_at
FROM (SELECT *, row_number() OVER (PARTITION BY review_id, order_id
                                   ORDER BY review_answered_at DESC NULLS LAST, review_created_at DESC NULLS LAST,
                                            review_comment_message DESC NULLS LAST) AS rn
      FROM bronze)
WHERE rn = 1
), live AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) AS rn
                 FROM shop_orders) WHERE rn = 1 AND NOT is_deleted
), lines AS (
  SELECT order_id, order_item_id, max(seller_id) AS seller_id, max(price) AS price, max(shipping_limit_date) AS due
  FROM order_items GROUP BY 1, 2
), sold AS (
  SELECT l.*, o.order_delivered_carrier_date AS handed, coalesce(lower(trim(o.order_status, E' \t\n\r\f\x0B')), '') = 'canceled' AS canceled
  FROM lines l JOIN live o USING (order_id)
), per_line AS (
  SELECT seller_id, count(DISTINCT order_id) AS order_count, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
         avg(CASE WHEN handed > due THEN 1.0 WHEN handed <= due THEN 0.0 END) AS late_handover_share,
         count(DISTINCT order_id) FILTER (canceled) / count(DISTINCT order_id) AS canceled_share
  FROM sold GROUP BY 1
), rated AS (
  SELECT seller_id, count(review_score) AS review_count, avg(review_score) AS review_score
  FROM (SELECT DISTINCT seller_id, order_id FROM sold) JOIN reviews USING (order_id) GROUP BY 1
)
SELECT p.*, coalesce(r.review_count, 0) AS review_count, r.review_score FROM per_line p LEFT JOIN rated r USING (seller_id)
