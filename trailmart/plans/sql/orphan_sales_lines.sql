-- Reference SQL: cleaned sales lines with no matching product or customer.
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id,
  s.sls_order_dt AS order_date, s.sls_sales AS sales_amount,
  CASE WHEN p.product_number IS NULL AND c.customer_id IS NULL THEN 'both'
       WHEN p.product_number IS NULL THEN 'product' ELSE 'customer' END AS missing
FROM silver_sales s
LEFT JOIN (SELECT DISTINCT product_number FROM dim_products) p ON p.product_number = s.sls_prd_key
LEFT JOIN (SELECT DISTINCT customer_id FROM dim_customers) c ON c.customer_id = s.sls_cust_id
WHERE p.product_number IS NULL OR c.customer_id IS NULL
