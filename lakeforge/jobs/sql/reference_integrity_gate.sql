WITH c AS (
  SELECT 'shop_orders' AS table_name, 'customer_id_exists' AS check_name, count(*) AS checked_rows,
         count_if(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)) AS failed_rows FROM shop_orders
  UNION ALL SELECT 'order_items' AS table_name, 'order_id_exists' AS check_name, count(*) AS checked_rows,
         count_if(order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS failed_rows FROM order_items
  UNION ALL SELECT 'order_payments' AS table_name, 'order_id_exists' AS check_name, count(*) AS checked_rows,
         count_if(order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS failed_rows FROM order_payments
  UNION ALL SELECT 'order_reviews' AS table_name, 'order_id_exists' AS check_name, count(*) AS checked_rows,
         count_if(order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS failed_rows FROM order_reviews
  UNION ALL SELECT 'order_items' AS table_name, 'product_id_exists' AS check_name, count(*) AS checked_rows,
         count_if(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS failed_rows FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'seller_id_exists' AS check_name, count(*) AS checked_rows,
         count_if(seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM merchants WHERE seller_id IS NOT NULL)) AS failed_rows FROM order_items
  UNION ALL SELECT 'products', 'product_category_name_exists', count(*), count_if(name IS NOT NULL AND name NOT IN (
         SELECT nullif(lower(trim(product_category_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') FROM category_names WHERE nullif(lower(trim(product_category_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') IS NOT NULL))
  FROM (SELECT nullif(lower(trim(product_category_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS name FROM products)
)
SELECT 'b1' AS batch_id, table_name, 'transformed' AS layer, check_name, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM c
