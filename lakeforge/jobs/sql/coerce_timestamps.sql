SELECT review_id, order_id,
       CASE WHEN regexp_full_match(trim(review_creation_date, E' \t\n\r\f\x0B'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(trim(review_creation_date, E' \t\n\r\f\x0B'), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(review_creation_date, E' \t\n\r\f\x0B'), '\d{4}-\d{2}-\d{2}')
                 THEN try_strptime(trim(review_creation_date, E' \t\n\r\f\x0B'), '%Y-%m-%d') END AS review_creation_date,
       CASE WHEN regexp_full_match(trim(review_answer_timestamp, E' \t\n\r\f\x0B'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(trim(review_answer_timestamp, E' \t\n\r\f\x0B'), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(review_answer_timestamp, E' \t\n\r\f\x0B'), '\d{4}-\d{2}-\d{2}')
                 THEN try_strptime(trim(review_answer_timestamp, E' \t\n\r\f\x0B'), '%Y-%m-%d') END AS review_answer_timestamp
FROM order_reviews
