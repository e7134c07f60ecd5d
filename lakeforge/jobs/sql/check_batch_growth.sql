SELECT batch_date, row_count, lag(row_count) OVER (ORDER BY batch_date) AS previous_count,
       coalesce(row_count > lag(row_count) OVER (ORDER BY batch_date), true) AS passed
FROM (SELECT CAST(ingested_at AS DATE) AS batch_date, count(*) AS row_count FROM shop_orders GROUP BY 1)
ORDER BY batch_date
