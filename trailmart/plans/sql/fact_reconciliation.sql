-- Reference SQL: the fact against cleaned sales.
SELECT (SELECT count(*) FROM silver_sales)::BIGINT AS silver_rows, count(*)::BIGINT AS fact_rows,
  (SELECT sum(sls_sales) FROM silver_sales)::BIGINT AS silver_revenue, sum(sales_amount)::BIGINT AS fact_revenue,
  count(*) FILTER (WHERE product_key IS NULL)::BIGINT AS null_product_key,
  count(*) FILTER (WHERE customer_key IS NULL)::BIGINT AS null_customer_key,
  count(*) FILTER (WHERE order_date IS NULL)::BIGINT AS null_order_date,
  count(*) FILTER (WHERE sales_amount < 0 OR quantity < 0)::BIGINT AS return_lines,
  count(*) FILTER (WHERE shipping_date > due_date)::BIGINT AS late_lines
FROM fact_sales
