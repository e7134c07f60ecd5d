SELECT 'order_payments' AS table_name, 1 AS column_position, 'order_id' AS column_name, CASE WHEN count_if((order_id IS NOT NULL AND order_id <> '')) = 0 THEN 'string' WHEN count_if((order_id IS NOT NULL AND order_id <> '') AND NOT regexp_full_match(order_id, '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((order_id IS NOT NULL AND order_id <> '') AND NOT regexp_full_match(order_id, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((order_id IS NOT NULL AND order_id <> '') AND NOT regexp_full_match(order_id, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((order_id IS NOT NULL AND order_id <> '') AND NOT regexp_full_match(order_id, '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 2 AS column_position, 'payment_sequential' AS column_name, CASE WHEN count_if((CAST(payment_sequential AS VARCHAR) IS NOT NULL AND CAST(payment_sequential AS VARCHAR) <> '')) = 0 THEN 'string' WHEN count_if((CAST(payment_sequential AS VARCHAR) IS NOT NULL AND CAST(payment_sequential AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(payment_sequential AS VARCHAR), '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((CAST(payment_sequential AS VARCHAR) IS NOT NULL AND CAST(payment_sequential AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(payment_sequential AS VARCHAR), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((CAST(payment_sequential AS VARCHAR) IS NOT NULL AND CAST(payment_sequential AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(payment_sequential AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((CAST(payment_sequential AS VARCHAR) IS NOT NULL AND CAST(payment_sequential AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(payment_sequential AS VARCHAR), '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 3 AS column_position, 'payment_type' AS column_name, CASE WHEN count_if((payment_type IS NOT NULL AND payment_type <> '')) = 0 THEN 'string' WHEN count_if((payment_type IS NOT NULL AND payment_type <> '') AND NOT regexp_full_match(payment_type, '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((payment_type IS NOT NULL AND payment_type <> '') AND NOT regexp_full_match(payment_type, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((payment_type IS NOT NULL AND payment_type <> '') AND NOT regexp_full_match(payment_type, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((payment_type IS NOT NULL AND payment_type <> '') AND NOT regexp_full_match(payment_type, '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 4 AS column_position, 'payment_installments' AS column_name, CASE WHEN count_if((CAST(payment_installments AS VARCHAR) IS NOT NULL AND CAST(payment_installments AS VARCHAR) <> '')) = 0 THEN 'string' WHEN count_if((CAST(payment_installments AS VARCHAR) IS NOT NULL AND CAST(payment_installments AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(payment_installments AS VARCHAR), '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((CAST(payment_installments AS VARCHAR) IS NOT NULL AND CAST(payment_installments AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(payment_installments AS VARCHAR), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((CAST(payment_installments AS VARCHAR) IS NOT NULL AND CAST(payment_installments AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(payment_installments AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((CAST(payment_installments AS VARCHAR) IS NOT NULL AND CAST(payment_installments AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(payment_installments AS VARCHAR), '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 5 AS column_position, 'payment_value' AS column_name, CASE WHEN count_if((CAST(payment_value AS VARCHAR) IS NOT NULL AND CAST(payment_value AS VARCHAR) <> '')) = 0 THEN 'string' WHEN count_if((CAST(payment_value AS VARCHAR) IS NOT NULL AND CAST(payment_value AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(payment_value AS VARCHAR), '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((CAST(payment_value AS VARCHAR) IS NOT NULL AND CAST(payment_value AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(payment_value AS VARCHAR), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((CAST(payment_value AS VARCHAR) IS NOT NULL AND CAST(payment_value AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(payment_value AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((CAST(payment_value AS VARCHAR) IS NOT NULL AND CAST(payment_value AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(payment_value AS VARCHAR), '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM order_payments
UNION ALL
SELECT 'geolocation' AS table_name, 1 AS column_position, 'geolocation_zip_code_prefix' AS column_name, CASE WHEN count_if((geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix <> '')) = 0 THEN 'string' WHEN count_if((geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix <> '') AND NOT regexp_full_match(geolocation_zip_code_prefix, '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix <> '') AND NOT regexp_full_match(geolocation_zip_code_prefix, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix <> '') AND NOT regexp_full_match(geolocation_zip_code_prefix, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix <> '') AND NOT regexp_full_match(geolocation_zip_code_prefix, '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 2 AS column_position, 'geolocation_lat' AS column_name, CASE WHEN count_if((CAST(geolocation_lat AS VARCHAR) IS NOT NULL AND CAST(geolocation_lat AS VARCHAR) <> '')) = 0 THEN 'string' WHEN count_if((CAST(geolocation_lat AS VARCHAR) IS NOT NULL AND CAST(geolocation_lat AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(geolocation_lat AS VARCHAR), '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((CAST(geolocation_lat AS VARCHAR) IS NOT NULL AND CAST(geolocation_lat AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(geolocation_lat AS VARCHAR), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((CAST(geolocation_lat AS VARCHAR) IS NOT NULL AND CAST(geolocation_lat AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(geolocation_lat AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((CAST(geolocation_lat AS VARCHAR) IS NOT NULL AND CAST(geolocation_lat AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(geolocation_lat AS VARCHAR), '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 3 AS column_position, 'geolocation_lng' AS column_name, CASE WHEN count_if((CAST(geolocation_lng AS VARCHAR) IS NOT NULL AND CAST(geolocation_lng AS VARCHAR) <> '')) = 0 THEN 'string' WHEN count_if((CAST(geolocation_lng AS VARCHAR) IS NOT NULL AND CAST(geolocation_lng AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(geolocation_lng AS VARCHAR), '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((CAST(geolocation_lng AS VARCHAR) IS NOT NULL AND CAST(geolocation_lng AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(geolocation_lng AS VARCHAR), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((CAST(geolocation_lng AS VARCHAR) IS NOT NULL AND CAST(geolocation_lng AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(geolocation_lng AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((CAST(geolocation_lng AS VARCHAR) IS NOT NULL AND CAST(geolocation_lng AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(geolocation_lng AS VARCHAR), '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 4 AS column_position, 'geolocation_city' AS column_name, CASE WHEN count_if((geolocation_city IS NOT NULL AND geolocation_city <> '')) = 0 THEN 'string' WHEN count_if((geolocation_city IS NOT NULL AND geolocation_city <> '') AND NOT regexp_full_match(geolocation_city, '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((geolocation_city IS NOT NULL AND geolocation_city <> '') AND NOT regexp_full_match(geolocation_city, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((geolocation_city IS NOT NULL AND geolocation_city <> '') AND NOT regexp_full_match(geolocation_city, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((geolocation_city IS NOT NULL AND geolocation_city <> '') AND NOT regexp_full_match(geolocation_city, '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 5 AS column_position, 'geolocation_state' AS column_name, CASE WHEN count_if((geolocation_state IS NOT NULL AND geolocation_state <> '')) = 0 THEN 'string' WHEN count_if((geolocation_state IS NOT NULL AND geolocation_state <> '') AND NOT regexp_full_match(geolocation_state, '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((geolocation_state IS NOT NULL AND geolocation_state <> '') AND NOT regexp_full_match(geolocation_state, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((geolocation_state IS NOT NULL AND geolocation_state <> '') AND NOT regexp_full_match(geolocation_state, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((geolocation_state IS NOT NULL AND geolocation_state <> '') AND NOT regexp_full_match(geolocation_state, '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM geolocation
UNION ALL
SELECT 'order_reviews' AS table_name, 1 AS column_position, 'review_id' AS column_name, CASE WHEN count_if((review_id IS NOT NULL AND review_id <> '')) = 0 THEN 'string' WHEN count_if((review_id IS NOT NULL AND review_id <> '') AND NOT regexp_full_match(review_id, '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((review_id IS NOT NULL AND review_id <> '') AND NOT regexp_full_match(review_id, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((review_id IS NOT NULL AND review_id <> '') AND NOT regexp_full_match(review_id, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((review_id IS NOT NULL AND review_id <> '') AND NOT regexp_full_match(review_id, '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 2 AS column_position, 'order_id' AS column_name, CASE WHEN count_if((order_id IS NOT NULL AND order_id <> '')) = 0 THEN 'string' WHEN count_if((order_id IS NOT NULL AND order_id <> '') AND NOT regexp_full_match(order_id, '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((order_id IS NOT NULL AND order_id <> '') AND NOT regexp_full_match(order_id, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((order_id IS NOT NULL AND order_id <> '') AND NOT regexp_full_match(order_id, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((order_id IS NOT NULL AND order_id <> '') AND NOT regexp_full_match(order_id, '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 3 AS column_position, 'review_score' AS column_name, CASE WHEN count_if((CAST(review_score AS VARCHAR) IS NOT NULL AND CAST(review_score AS VARCHAR) <> '')) = 0 THEN 'string' WHEN count_if((CAST(review_score AS VARCHAR) IS NOT NULL AND CAST(review_score AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(review_score AS VARCHAR), '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((CAST(review_score AS VARCHAR) IS NOT NULL AND CAST(review_score AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(review_score AS VARCHAR), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((CAST(review_score AS VARCHAR) IS NOT NULL AND CAST(review_score AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(review_score AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((CAST(review_score AS VARCHAR) IS NOT NULL AND CAST(review_score AS VARCHAR) <> '') AND NOT regexp_full_match(CAST(review_score AS VARCHAR), '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 4 AS column_position, 'review_comment_title' AS column_name, CASE WHEN count_if((review_comment_title IS NOT NULL AND review_comment_title <> '')) = 0 THEN 'string' WHEN count_if((review_comment_title IS NOT NULL AND review_comment_title <> '') AND NOT regexp_full_match(review_comment_title, '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((review_comment_title IS NOT NULL AND review_comment_title <> '') AND NOT regexp_full_match(review_comment_title, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((review_comment_title IS NOT NULL AND review_comment_title <> '') AND NOT regexp_full_match(review_comment_title, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((review_comment_title IS NOT NULL AND review_comment_title <> '') AND NOT regexp_full_match(review_comment_title, '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 5 AS column_position, 'review_comment_message' AS column_name, CASE WHEN count_if((review_comment_message IS NOT NULL AND review_comment_message <> '')) = 0 THEN 'string' WHEN count_if((review_comment_message IS NOT NULL AND review_comment_message <> '') AND NOT regexp_full_match(review_comment_message, '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((review_comment_message IS NOT NULL AND review_comment_message <> '') AND NOT regexp_full_match(review_comment_message, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((review_comment_message IS NOT NULL AND review_comment_message <> '') AND NOT regexp_full_match(review_comment_message, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((review_comment_message IS NOT NULL AND review_comment_message <> '') AND NOT regexp_full_match(review_comment_message, '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 6 AS column_position, 'review_creation_date' AS column_name, CASE WHEN count_if((review_creation_date IS NOT NULL AND review_creation_date <> '')) = 0 THEN 'string' WHEN count_if((review_creation_date IS NOT NULL AND review_creation_date <> '') AND NOT regexp_full_match(review_creation_date, '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((review_creation_date IS NOT NULL AND review_creation_date <> '') AND NOT regexp_full_match(review_creation_date, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((review_creation_date IS NOT NULL AND review_creation_date <> '') AND NOT regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((review_creation_date IS NOT NULL AND review_creation_date <> '') AND NOT regexp_full_match(review_creation_date, '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 7 AS column_position, 'review_answer_timestamp' AS column_name, CASE WHEN count_if((review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> '')) = 0 THEN 'string' WHEN count_if((review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> '') AND NOT regexp_full_match(review_answer_timestamp, '-?[0-9]+')) = 0 THEN 'bigint' WHEN count_if((review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> '') AND NOT regexp_full_match(review_answer_timestamp, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double' WHEN count_if((review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> '') AND NOT regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) = 0 THEN 'timestamp' WHEN count_if((review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> '') AND NOT regexp_full_match(review_answer_timestamp, '(?i)(true|false)')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type FROM order_reviews
