WITH live AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_seq DESC, ingested_at DESC) AS rn
                 FROM shop_orders) WHERE rn = 1 AND NOT is_deleted
), people AS (
  SELECT customer_id, arg_max(customer_unique_id, (updated_at, ingested_at)) AS person FROM buyers GROUP BY 1
), months AS (
  SELECT DISTINCT person, date_trunc('month', order_purchase_timestamp) AS month
  FROM live JOIN people USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL
), cohorts AS (
  SELECT person, min(month) AS cohort FROM months GROUP BY 1
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_size, count(*) AS active_customers, count(*) / cohort_size AS retention
FROM months JOIN cohorts USING (person) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
