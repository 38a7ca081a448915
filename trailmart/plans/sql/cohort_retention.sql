-- Reference SQL: customers of a first-purchase month who buy again later.
, buying_months AS (
  SELECT customer_key, date_trunc('month', order_date)::DATE AS month, sum(sales_amount) AS revenue
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
), cohorts AS (
  SELECT customer_key, min(month) AS cohort_month FROM buying_months GROUP BY ALL
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_customers,
       count(*) AS active_customers, count(*) * 100 / cohort_customers AS retention_pct, sum(revenue)::BIGINT AS revenue
FROM buying_months JOIN cohorts USING (customer_key) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_customers
