SELECT customer_id, customer_unique_id,
       CASE WHEN regexp_full_match(trim(customer_zip_code_prefix, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{1,5}')
            THEN lpad(trim(customer_zip_code_prefix, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 5, '0') END AS customer_zip_code_prefix,
       nullif(trim(customer_city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS customer_city,
       upper(nullif(trim(customer_state, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')) AS customer_state,
       updated_at, is_deleted, ingested_at
FROM buyers
