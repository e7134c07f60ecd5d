WITH t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) AS rn
                 FROM shop_orders WHERE ingested_at < TIMESTAMP '2021-01-01 00:00:00') WHERE rn = 1
), b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) AS rn
                 FROM shop_orders WHERE ingested_at >= TIMESTAMP '2021-01-01 00:00:00') WHERE rn = 1
)
SELECT b.order_id, b.updated_at, b.change_seq,
       CASE WHEN t.order_id IS NOT NULL AND (t.updated_at > b.updated_at
                 OR (t.updated_at = b.updated_at AND t.change_seq >= b.change_seq)) THEN 'ignore'
            WHEN b.is_deleted THEN 'delete'
            WHEN t.order_id IS NULL OR t.is_deleted THEN 'insert'
            ELSE 'update' END AS change_type
FROM b LEFT JOIN t ON b.order_id = t.order_id
