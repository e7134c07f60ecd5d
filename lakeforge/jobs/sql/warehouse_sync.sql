WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
                 FROM buyers) WHERE rn = 1
), rep AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
                 FROM buyers WHERE ingested_at < TIMESTAMP '2021-01-01 00:00:00') WHERE rn = 1
)
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       c.updated_at, c.is_deleted,
       CASE WHEN r.customer_id IS NULL THEN 'insert' ELSE 'update' END AS action
FROM cur c LEFT JOIN rep r ON c.customer_id = r.customer_id
WHERE r.customer_id IS NULL
   OR c.customer_unique_id IS DISTINCT FROM r.customer_unique_id
   OR c.customer_zip_code_prefix IS DISTINCT FROM r.customer_zip_code_prefix
   OR c.customer_city IS DISTINCT FROM r.customer_city
   OR c.customer_state IS DISTINCT FROM r.customer_state
   OR c.updated_at IS DISTINCT FROM r.updated_at
   OR c.is_deleted IS DISTINCT FROM r.is_deleted
