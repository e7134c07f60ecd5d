WITH c AS (
  SELECT 'review_creation_date' AS column_name, count(*) AS checked_rows,
         count_if(review_creation_date IS NOT NULL AND NOT coalesce(
           regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS failed_rows
  FROM order_reviews
  UNION ALL
  SELECT 'review_answer_timestamp', count(*),
         count_if(review_answer_timestamp IS NOT NULL AND NOT coalesce(
           regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
  FROM order_reviews
)
SELECT column_name, checked_rows, failed_rows, failed_rows = 0 AS passed FROM c
