SELECT order_id, change_seq,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
       strftime(order_purchase_timestamp, '%Y-%m') AS period,
       date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS month_start
FROM shop_orders
