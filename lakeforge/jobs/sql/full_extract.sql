SELECT c.table_name, n.row_count, TIMESTAMP '2022-07-01 00:00:00' AS landed_at
FROM load_config c JOIN (
  SELECT 'order_payments' AS table_name, count(*) AS row_count FROM order_payments
  UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
  UNION ALL SELECT 'geolocation', count(*) FROM geolocation
  UNION ALL SELECT 'category_names', count(*) FROM category_names
) n ON c.table_name = n.table_name
WHERE c.watermark_column IS NULL
