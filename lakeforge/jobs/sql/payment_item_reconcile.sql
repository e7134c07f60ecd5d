WITH lines AS (
  SELECT order_id, order_item_id, max(price) AS price, max(freight_value) AS freight
  FROM order_items GROUP BY 1, 2
), items AS (
  SELECT order_id, CAST(sum(CAST(price AS DECIMAL(18,2)) + CAST(coalesce(freight, 0) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS items_total
  FROM lines GROUP BY 1
), pays AS (
  SELECT order_id, CAST(sum(CAST(v AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS payments_total
  FROM (SELECT order_id, payment_sequential, max(payment_value) AS v FROM order_payments GROUP BY 1, 2)
  GROUP BY 1
)
SELECT coalesce(i.order_id, p.order_id) AS order_id, items_total, payments_total,
       CAST(payments_total - items_total AS DECIMAL(18,2)) AS difference,
       coalesce(items_total IS NOT NULL AND payments_total IS NOT NULL
                AND abs(payments_total - items_total) <= 0.01, false) AS matched
FROM items i FULL OUTER JOIN pays p ON i.order_id = p.order_id
