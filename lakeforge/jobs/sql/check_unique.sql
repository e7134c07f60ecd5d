WITH c AS (
  SELECT order_id, order_item_id, count(*) AS row_count FROM order_items GROUP BY 1, 2 HAVING count(*) > 1
), v AS (
  SELECT order_id, order_item_id, count(*) AS variants FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1, 2
)
SELECT c.order_id, c.order_item_id, c.row_count, v.variants = 1 AS identical
FROM c JOIN v ON c.order_id = v.order_id AND c.order_item_id = v.order_item_id
