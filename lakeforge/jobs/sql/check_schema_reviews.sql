WITH bad AS (
  SELECT count_if(review_creation_date IS NOT NULL AND NOT coalesce(
           regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS c,
         count_if(review_answer_timestamp IS NOT NULL AND NOT coalesce(
           regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS a
  FROM order_reviews
)
SELECT 'review_id' AS column_name, 'string' AS expected_type, 'string' AS actual_type, 'ok' AS status, CAST(0 AS BIGINT) AS failed_rows, true AS passed
UNION ALL SELECT 'order_id', 'string', 'string', 'ok', 0, true
UNION ALL SELECT 'review_score', 'int', 'int', 'ok', 0, true
UNION ALL SELECT 'review_comment_title', 'string', 'string', 'ok', 0, true
UNION ALL SELECT 'review_comment_message', 'string', 'string', 'ok', 0, true
UNION ALL SELECT 'review_creation_date', 'timestamp', 'string', 'mistyped', c, c = 0 FROM bad
UNION ALL SELECT 'review_answer_timestamp', 'timestamp', 'string', 'mistyped', a, a = 0 FROM bad
UNION ALL SELECT 'review_channel', 'string', NULL, 'missing', 0, false
