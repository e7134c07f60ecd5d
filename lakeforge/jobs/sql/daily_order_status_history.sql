WITH days AS (
  SELECT CAST(unnest(generate_series(min(CAST(updated_at AS DATE)), max(CAST(updated_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS snapshot_date
  FROM shop_orders
), states AS (
  SELECT *, lead(day) OVER (PARTITION BY order_id ORDER BY day) AS next_day FROM (
    SELECT *, CAST(updated_at AS DATE) AS day,
           row_number() OVER (PARTITION BY order_id, CAST(updated_at AS DATE) ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1
)
SELECT snapshot_date, lower(nullif(trim(order_status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')) AS order_status, count(*) AS order_count
FROM days JOIN states ON snapshot_date >= day AND (next_day IS NULL OR snapshot_date < next_day)
WHERE NOT is_deleted GROUP BY 1, 2
