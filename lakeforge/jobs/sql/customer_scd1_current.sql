SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       updated_at, is_deleted
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
      FROM buyers)
WHERE rn = 1
