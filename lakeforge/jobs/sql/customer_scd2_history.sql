WITH steps AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY ingested_at DESC) AS rn
    FROM buyers) WHERE rn = 1
), prev AS (
  SELECT *, lag(is_deleted) OVER w AS p_del, lag(customer_unique_id) OVER w AS p_uid,
         lag(customer_zip_code_prefix) OVER w AS p_zip, lag(customer_city) OVER w AS p_city,
         lag(customer_state) OVER w AS p_state
  FROM steps WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
), flagged AS (
  SELECT *, (NOT is_deleted AND (p_del IS NULL OR p_del
             OR p_uid IS DISTINCT FROM customer_unique_id OR p_zip IS DISTINCT FROM customer_zip_code_prefix
             OR p_city IS DISTINCT FROM customer_city OR p_state IS DISTINCT FROM customer_state)) AS opens
  FROM prev
), closed AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
  FROM flagged WHERE opens OR is_deleted
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM closed WHERE opens
