SELECT * FROM shop_orders
WHERE CAST(updated_at AS DATE) IN (DATE '2021-11-24', DATE '2021-11-25', DATE '2021-11-26', DATE '2022-01-03')
