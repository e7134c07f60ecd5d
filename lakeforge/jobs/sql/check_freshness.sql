WITH n AS (
  SELECT 'shop_orders' AS table_name, max(ingested_at) AS newest_at FROM shop_orders
  UNION ALL SELECT 'buyers', max(ingested_at) FROM buyers
  UNION ALL SELECT 'merchants', max(ingested_at) FROM merchants
)
SELECT table_name, newest_at,
       CAST(floor(date_diff('microsecond', newest_at, TIMESTAMP '2022-08-03 00:00:00') / 3600000000.0) AS BIGINT) AS age_hours,
       coalesce(floor(date_diff('microsecond', newest_at, TIMESTAMP '2022-08-03 00:00:00') / 3600000000.0) <= 24, false) AS passed
FROM n
