SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(max(length(CAST(order_item_id AS VARCHAR))) AS INTEGER) AS max_width FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CAST(max(length(CAST(price AS VARCHAR))) AS INTEGER) AS max_width FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, CAST(max(length(CAST(freight_value AS VARCHAR))) AS INTEGER) AS max_width FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, CAST(max(length(CAST(payment_sequential AS VARCHAR))) AS INTEGER) AS max_width FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, CAST(max(length(CAST(payment_installments AS VARCHAR))) AS INTEGER) AS max_width FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, CAST(max(length(CAST(payment_value AS VARCHAR))) AS INTEGER) AS max_width FROM order_payments
UNION ALL
SELECT 'products' AS table_name, 'product_name_length' AS column_name, CAST(max(length(CAST(product_name_length AS VARCHAR))) AS INTEGER) AS max_width FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_length' AS column_name, CAST(max(length(CAST(product_description_length AS VARCHAR))) AS INTEGER) AS max_width FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, CAST(max(length(CAST(product_photos_qty AS VARCHAR))) AS INTEGER) AS max_width FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, CAST(max(length(CAST(product_weight_g AS VARCHAR))) AS INTEGER) AS max_width FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, CAST(max(length(CAST(product_length_cm AS VARCHAR))) AS INTEGER) AS max_width FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, CAST(max(length(CAST(product_height_cm AS VARCHAR))) AS INTEGER) AS max_width FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, CAST(max(length(CAST(product_width_cm AS VARCHAR))) AS INTEGER) AS max_width FROM products
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, CAST(max(length(CAST(geolocation_lat AS VARCHAR))) AS INTEGER) AS max_width FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, CAST(max(length(CAST(geolocation_lng AS VARCHAR))) AS INTEGER) AS max_width FROM geolocation
