WITH c AS (
  SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS checked_rows,
         count_if(order_purchase_timestamp IS NULL) AS failed_rows, 0.0 AS max_fraction FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_approved_at', count(*), count_if(order_approved_at IS NULL), 0.2 FROM shop_orders
  UNION ALL SELECT 'buyers', 'customer_zip_code_prefix', count(*), count_if(customer_zip_code_prefix IS NULL), 0.02 FROM buyers
  UNION ALL SELECT 'buyers', 'customer_city', count(*), count_if(customer_city IS NULL), 0.0 FROM buyers
  UNION ALL SELECT 'order_reviews', 'review_score', count(*), count_if(review_score IS NULL), 0.01 FROM order_reviews
)
SELECT table_name, column_name, checked_rows, failed_rows,
       CASE WHEN checked_rows > 0 THEN failed_rows / checked_rows ELSE 0.0 END AS null_fraction,
       CAST(max_fraction AS DOUBLE) AS max_fraction,
       (CASE WHEN checked_rows > 0 THEN failed_rows / checked_rows ELSE 0.0 END) <= max_fraction AS passed
FROM c
