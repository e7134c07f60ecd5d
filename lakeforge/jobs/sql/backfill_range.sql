SELECT CAST(updated_at AS DATE) AS business_date, count(*) AS row_count
FROM shop_orders
WHERE updated_at >= TIMESTAMP '2021-11-20 00:00:00' AND updated_at < TIMESTAMP '2021-12-01 00:00:00'
GROUP BY 1
