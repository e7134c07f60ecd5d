SELECT review_id, order_id, review_score,
       coalesce(regexp_matches(review_comment_message, '[^ \t\n\x0B\f\r]'), false) AS has_message
FROM order_reviews
