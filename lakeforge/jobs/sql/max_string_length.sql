SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(max(length(order_id)) AS INTEGER) AS max_length FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST(max(length(customer_id)) AS INTEGER) AS max_length FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, CAST(max(length(order_status)) AS INTEGER) AS max_length FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(max(length(order_id)) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(max(length(product_id)) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST(max(length(seller_id)) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(max(length(order_id)) AS INTEGER) AS max_length FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CAST(max(length(payment_type)) AS INTEGER) AS max_length FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CAST(max(length(review_id)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CAST(max(length(order_id)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, CAST(max(length(review_comment_title)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, CAST(max(length(review_comment_message)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, CAST(max(length(review_creation_date)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, CAST(max(length(review_answer_timestamp)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'buyers' AS table_name, 'customer_id' AS column_name, CAST(max(length(customer_id)) AS INTEGER) AS max_length FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_unique_id' AS column_name, CAST(max(length(customer_unique_id)) AS INTEGER) AS max_length FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(max(length(customer_zip_code_prefix)) AS INTEGER) AS max_length FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_city' AS column_name, CAST(max(length(customer_city)) AS INTEGER) AS max_length FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_state' AS column_name, CAST(max(length(customer_state)) AS INTEGER) AS max_length FROM buyers
UNION ALL
SELECT 'merchants' AS table_name, 'seller_id' AS column_name, CAST(max(length(seller_id)) AS INTEGER) AS max_length FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'seller_zip_code_prefix' AS column_name, CAST(max(length(seller_zip_code_prefix)) AS INTEGER) AS max_length FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'seller_city' AS column_name, CAST(max(length(seller_city)) AS INTEGER) AS max_length FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'seller_state' AS column_name, CAST(max(length(seller_state)) AS INTEGER) AS max_length FROM merchants
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(max(length(product_id)) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, CAST(max(length(product_category_name)) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CAST(max(length(geolocation_zip_code_prefix)) AS INTEGER) AS max_length FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, CAST(max(length(geolocation_city)) AS INTEGER) AS max_length FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, CAST(max(length(geolocation_state)) AS INTEGER) AS max_length FROM geolocation
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name' AS column_name, CAST(max(length(product_category_name)) AS INTEGER) AS max_length FROM category_names
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name_english' AS column_name, CAST(max(length(product_category_name_english)) AS INTEGER) AS max_length FROM category_names
