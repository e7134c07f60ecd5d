SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, updated_at, is_deleted
FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC, ingested_at ASC) AS rn
      FROM merchants)
WHERE rn = 1
