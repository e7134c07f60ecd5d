SELECT CAST(ingested_at AS DATE) AS batch_date, count(*) AS row_count,
       count(*) FILTER (order_purchase_timestamp IS NULL) AS purchase_missing,
       count(*) FILTER (order_status NOT IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')) AS status_invalid,
       100 * greatest(purchase_missing, status_invalid) <= count(*) AS published
FROM shop_orders GROUP BY 1
