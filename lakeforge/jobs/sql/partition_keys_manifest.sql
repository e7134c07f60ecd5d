SELECT CAST(updated_at AS DATE) AS business_date, count(*) AS row_count,
       'landing/ecomm/shop_orders/' || strftime(updated_at::DATE, '%Y%m%d') || '/' || strftime(updated_at::DATE, '%Y%m%d')
       || '-shop-orders.csv' AS object_key
FROM shop_orders WHERE updated_at IS NOT NULL
GROUP BY 1, 3
