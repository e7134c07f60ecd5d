SELECT 'shop_orders' AS table_name, 1 AS column_position, 'order_id' AS column_name, 'VARCHAR(' || coalesce(max(length(order_id)), 0) || ')' AS sql_type FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 2 AS column_position, 'customer_id' AS column_name, 'VARCHAR(' || coalesce(max(length(customer_id)), 0) || ')' AS sql_type FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 3 AS column_position, 'order_status' AS column_name, 'VARCHAR(' || coalesce(max(length(order_status)), 0) || ')' AS sql_type FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 4 AS column_position, 'order_purchase_timestamp' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'shop_orders' AS table_name, 5 AS column_position, 'order_approved_at' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'shop_orders' AS table_name, 6 AS column_position, 'order_delivered_carrier_date' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'shop_orders' AS table_name, 7 AS column_position, 'order_delivered_customer_date' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'shop_orders' AS table_name, 8 AS column_position, 'order_estimated_delivery_date' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'shop_orders' AS table_name, 9 AS column_position, 'updated_at' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'shop_orders' AS table_name, 10 AS column_position, 'is_deleted' AS column_name, 'BOOLEAN' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'shop_orders' AS table_name, 11 AS column_position, 'ingested_at' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'shop_orders' AS table_name, 12 AS column_position, 'change_seq' AS column_name, 'INTEGER(' || coalesce(max(length(CAST(change_seq AS VARCHAR))), 0) || ')' AS sql_type FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 1 AS column_position, 'order_id' AS column_name, 'VARCHAR(' || coalesce(max(length(order_id)), 0) || ')' AS sql_type FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 2 AS column_position, 'order_item_id' AS column_name, 'INTEGER(' || coalesce(max(length(CAST(order_item_id AS VARCHAR))), 0) || ')' AS sql_type FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 3 AS column_position, 'product_id' AS column_name, 'VARCHAR(' || coalesce(max(length(product_id)), 0) || ')' AS sql_type FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 4 AS column_position, 'seller_id' AS column_name, 'VARCHAR(' || coalesce(max(length(seller_id)), 0) || ')' AS sql_type FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 5 AS column_position, 'shipping_limit_date' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'order_items' AS table_name, 6 AS column_position, 'price' AS column_name, 'FLOAT(' || (coalesce(max(length(CAST(price AS VARCHAR))), 0) + 2) || ',2)' AS sql_type FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 7 AS column_position, 'freight_value' AS column_name, 'FLOAT(' || (coalesce(max(length(CAST(freight_value AS VARCHAR))), 0) + 2) || ',2)' AS sql_type FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 1 AS column_position, 'order_id' AS column_name, 'VARCHAR(' || coalesce(max(length(order_id)), 0) || ')' AS sql_type FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 2 AS column_position, 'payment_sequential' AS column_name, 'INTEGER(' || coalesce(max(length(CAST(payment_sequential AS VARCHAR))), 0) || ')' AS sql_type FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 3 AS column_position, 'payment_type' AS column_name, 'VARCHAR(' || coalesce(max(length(payment_type)), 0) || ')' AS sql_type FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 4 AS column_position, 'payment_installments' AS column_name, 'INTEGER(' || coalesce(max(length(CAST(payment_installments AS VARCHAR))), 0) || ')' AS sql_type FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 5 AS column_position, 'payment_value' AS column_name, 'FLOAT(' || (coalesce(max(length(CAST(payment_value AS VARCHAR))), 0) + 2) || ',2)' AS sql_type FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 1 AS column_position, 'review_id' AS column_name, 'VARCHAR(' || coalesce(max(length(review_id)), 0) || ')' AS sql_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 2 AS column_position, 'order_id' AS column_name, 'VARCHAR(' || coalesce(max(length(order_id)), 0) || ')' AS sql_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 3 AS column_position, 'review_score' AS column_name, 'INTEGER(' || coalesce(max(length(CAST(review_score AS VARCHAR))), 0) || ')' AS sql_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 4 AS column_position, 'review_comment_title' AS column_name, 'VARCHAR(' || coalesce(max(length(review_comment_title)), 0) || ')' AS sql_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 5 AS column_position, 'review_comment_message' AS column_name, 'VARCHAR(' || coalesce(max(length(review_comment_message)), 0) || ')' AS sql_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 6 AS column_position, 'review_creation_date' AS column_name, 'VARCHAR(' || coalesce(max(length(review_creation_date)), 0) || ')' AS sql_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 7 AS column_position, 'review_answer_timestamp' AS column_name, 'VARCHAR(' || coalesce(max(length(review_answer_timestamp)), 0) || ')' AS sql_type FROM order_reviews
UNION ALL
SELECT 'buyers' AS table_name, 1 AS column_position, 'customer_id' AS column_name, 'VARCHAR(' || coalesce(max(length(customer_id)), 0) || ')' AS sql_type FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 2 AS column_position, 'customer_unique_id' AS column_name, 'VARCHAR(' || coalesce(max(length(customer_unique_id)), 0) || ')' AS sql_type FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 3 AS column_position, 'customer_zip_code_prefix' AS column_name, 'VARCHAR(' || coalesce(max(length(customer_zip_code_prefix)), 0) || ')' AS sql_type FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 4 AS column_position, 'customer_city' AS column_name, 'VARCHAR(' || coalesce(max(length(customer_city)), 0) || ')' AS sql_type FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 5 AS column_position, 'customer_state' AS column_name, 'VARCHAR(' || coalesce(max(length(customer_state)), 0) || ')' AS sql_type FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 6 AS column_position, 'updated_at' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'buyers' AS table_name, 7 AS column_position, 'is_deleted' AS column_name, 'BOOLEAN' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'buyers' AS table_name, 8 AS column_position, 'ingested_at' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'merchants' AS table_name, 1 AS column_position, 'seller_id' AS column_name, 'VARCHAR(' || coalesce(max(length(seller_id)), 0) || ')' AS sql_type FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 2 AS column_position, 'seller_zip_code_prefix' AS column_name, 'VARCHAR(' || coalesce(max(length(seller_zip_code_prefix)), 0) || ')' AS sql_type FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 3 AS column_position, 'seller_city' AS column_name, 'VARCHAR(' || coalesce(max(length(seller_city)), 0) || ')' AS sql_type FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 4 AS column_position, 'seller_state' AS column_name, 'VARCHAR(' || coalesce(max(length(seller_state)), 0) || ')' AS sql_type FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 5 AS column_position, 'updated_at' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'merchants' AS table_name, 6 AS column_position, 'is_deleted' AS column_name, 'BOOLEAN' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'merchants' AS table_name, 7 AS column_position, 'ingested_at' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'products' AS table_name, 1 AS column_position, 'product_id' AS column_name, 'VARCHAR(' || coalesce(max(length(product_id)), 0) || ')' AS sql_type FROM products
UNION ALL
SELECT 'products' AS table_name, 2 AS column_position, 'product_category_name' AS column_name, 'VARCHAR(' || coalesce(max(length(product_category_name)), 0) || ')' AS sql_type FROM products
UNION ALL
SELECT 'products' AS table_name, 3 AS column_position, 'product_name_length' AS column_name, 'INTEGER(' || coalesce(max(length(CAST(product_name_length AS VARCHAR))), 0) || ')' AS sql_type FROM products
UNION ALL
SELECT 'products' AS table_name, 4 AS column_position, 'product_description_length' AS column_name, 'INTEGER(' || coalesce(max(length(CAST(product_description_length AS VARCHAR))), 0) || ')' AS sql_type FROM products
UNION ALL
SELECT 'products' AS table_name, 5 AS column_position, 'product_photos_qty' AS column_name, 'INTEGER(' || coalesce(max(length(CAST(product_photos_qty AS VARCHAR))), 0) || ')' AS sql_type FROM products
UNION ALL
SELECT 'products' AS table_name, 6 AS column_position, 'product_weight_g' AS column_name, 'FLOAT(' || (coalesce(max(length(CAST(product_weight_g AS VARCHAR))), 0) + 2) || ',2)' AS sql_type FROM products
UNION ALL
SELECT 'products' AS table_name, 7 AS column_position, 'product_length_cm' AS column_name, 'FLOAT(' || (coalesce(max(length(CAST(product_length_cm AS VARCHAR))), 0) + 2) || ',2)' AS sql_type FROM products
UNION ALL
SELECT 'products' AS table_name, 8 AS column_position, 'product_height_cm' AS column_name, 'FLOAT(' || (coalesce(max(length(CAST(product_height_cm AS VARCHAR))), 0) + 2) || ',2)' AS sql_type FROM products
UNION ALL
SELECT 'products' AS table_name, 9 AS column_position, 'product_width_cm' AS column_name, 'FLOAT(' || (coalesce(max(length(CAST(product_width_cm AS VARCHAR))), 0) + 2) || ',2)' AS sql_type FROM products
UNION ALL
SELECT 'products' AS table_name, 10 AS column_position, 'updated_at' AS column_name, 'TIMESTAMP' AS sql_type FROM (SELECT 1)
UNION ALL
SELECT 'geolocation' AS table_name, 1 AS column_position, 'geolocation_zip_code_prefix' AS column_name, 'VARCHAR(' || coalesce(max(length(geolocation_zip_code_prefix)), 0) || ')' AS sql_type FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 2 AS column_position, 'geolocation_lat' AS column_name, 'FLOAT(' || (coalesce(max(length(CAST(geolocation_lat AS VARCHAR))), 0) + 2) || ',6)' AS sql_type FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 3 AS column_position, 'geolocation_lng' AS column_name, 'FLOAT(' || (coalesce(max(length(CAST(geolocation_lng AS VARCHAR))), 0) + 2) || ',6)' AS sql_type FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 4 AS column_position, 'geolocation_city' AS column_name, 'VARCHAR(' || coalesce(max(length(geolocation_city)), 0) || ')' AS sql_type FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 5 AS column_position, 'geolocation_state' AS column_name, 'VARCHAR(' || coalesce(max(length(geolocation_state)), 0) || ')' AS sql_type FROM geolocation
UNION ALL
SELECT 'category_names' AS table_name, 1 AS column_position, 'product_category_name' AS column_name, 'VARCHAR(' || coalesce(max(length(product_category_name)), 0) || ')' AS sql_type FROM category_names
UNION ALL
SELECT 'category_names' AS table_name, 2 AS column_position, 'product_category_name_english' AS column_name, 'VARCHAR(' || coalesce(max(length(product_category_name_english)), 0) || ')' AS sql_type FROM category_names
