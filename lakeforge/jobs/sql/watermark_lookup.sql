SELECT n.table_name, c.last_extract_date
FROM (VALUES ('shop_orders'), ('order_payments'), ('buyers'), ('Buyers'), ('not_a_table')) AS n(table_name)
LEFT JOIN load_config c ON c.table_name = n.table_name
