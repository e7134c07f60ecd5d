WITH c AS (
  SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) AS checked_rows,
         count_if(price < 0 OR price > 100000) AS failed_rows FROM order_items
  UNION ALL SELECT 'order_items', 'freight_value', count(*), count_if(freight_value < 0 OR freight_value > 10000) FROM order_items
  UNION ALL SELECT 'order_payments', 'payment_installments', count(*), count_if(payment_installments < 1 OR payment_installments > 24) FROM order_payments
  UNION ALL SELECT 'order_payments', 'payment_value', count(*), count_if(payment_value < 0 OR payment_value > 1000000) FROM order_payments
  UNION ALL SELECT 'order_reviews', 'review_score', count(*), count_if(review_score < 1 OR review_score > 5) FROM order_reviews
)
SELECT table_name, column_name, checked_rows, failed_rows, failed_rows = 0 AS passed FROM c
