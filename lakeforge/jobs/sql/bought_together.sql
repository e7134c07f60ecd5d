WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_items
), held AS (
  SELECT product_id, count(*) AS n FROM baskets GROUP BY 1
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT p.product_id, other_product_id,
       row_number() OVER (PARTITION BY p.product_id ORDER BY orders_together DESC, o.n, other_product_id) AS position,
       orders_together, orders_together / h.n AS confidence,
       orders_together / h.n / (o.n / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM pairs p JOIN held h ON p.product_id = h.product_id JOIN held o ON p.other_product_id = o.product_id
QUALIFY position <= 10
