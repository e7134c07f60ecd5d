WITH t AS (
  SELECT review_id, order_id, review_score,
         nullif(trim(review_comment_title, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS review_comment_title,
         nullif(trim(review_comment_message, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS review_comment_message,
         trim(review_creation_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS c, trim(review_answer_timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS a
  FROM order_reviews
)
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       CASE WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(c, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN try_strptime(c, '%Y-%m-%d') END AS review_created_at,
       CASE WHEN regexp_full_match(a, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(a, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(a, '\d{4}-\d{2}-\d{2}') THEN try_strptime(a, '%Y-%m-%d') END AS review_answered_at
FROM t
