WITH c AS (
  SELECT 'buyers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS checked_rows,
         count_if(NOT regexp_full_match(customer_zip_code_prefix, '[0-9]{5}')) AS failed_rows FROM buyers
  UNION ALL SELECT 'buyers', 'customer_state', count(*), count_if(NOT regexp_full_match(customer_state, '[A-Z]{2}')) FROM buyers
  UNION ALL SELECT 'merchants', 'seller_zip_code_prefix', count(*), count_if(NOT regexp_full_match(seller_zip_code_prefix, '[0-9]{5}')) FROM merchants
  UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', count(*), count_if(NOT regexp_full_match(geolocation_zip_code_prefix, '[0-9]{5}')) FROM geolocation
  UNION ALL SELECT 'shop_orders', 'order_id', count(*), count_if(NOT regexp_full_match(order_id, '[0-9a-f]{32}')) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', count(*), count_if(NOT regexp_full_match(customer_id, '[0-9a-f]{32}')) FROM shop_orders
)
SELECT table_name, column_name, checked_rows, failed_rows, failed_rows = 0 AS passed FROM c
