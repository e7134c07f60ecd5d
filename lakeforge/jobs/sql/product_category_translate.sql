WITH cur AS (
  SELECT product_id, product_category_name
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn FROM products)
  WHERE rn = 1
), lookup AS (
  SELECT lower(trim(product_category_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS m, min(trim(product_category_name_english, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS e
  FROM category_names GROUP BY 1
)
SELECT c.product_id, c.product_category_name, l.e AS category_english
FROM cur c LEFT JOIN lookup l ON lower(trim(c.product_category_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = l.m
