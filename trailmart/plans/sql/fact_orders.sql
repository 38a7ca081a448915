-- Reference SQL: one row per order and customer.
SELECT order_number, customer_key, min(order_date) AS first_order_date, max(shipping_date) AS last_shipping_date,
  max(due_date) AS last_due_date, count(*)::BIGINT AS line_count, sum(quantity)::BIGINT AS total_quantity,
  sum(sales_amount)::BIGINT AS total_sales
FROM fact_sales GROUP BY order_number, customer_key
