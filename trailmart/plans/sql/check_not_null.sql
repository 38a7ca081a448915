-- Reference SQL: NULL counts of the declared required columns.
SELECT 'silver_customers' AS checked_table, 'cst_id' AS checked_column, count(*) FILTER (WHERE cst_id IS NULL)::BIGINT AS null_rows FROM silver_customers
UNION ALL
SELECT 'silver_customers' AS checked_table, 'cst_key' AS checked_column, count(*) FILTER (WHERE cst_key IS NULL)::BIGINT AS null_rows FROM silver_customers
UNION ALL
SELECT 'silver_customers' AS checked_table, 'cst_create_date' AS checked_column, count(*) FILTER (WHERE cst_create_date IS NULL)::BIGINT AS null_rows FROM silver_customers
UNION ALL
SELECT 'silver_products' AS checked_table, 'prd_id' AS checked_column, count(*) FILTER (WHERE prd_id IS NULL)::BIGINT AS null_rows FROM silver_products
UNION ALL
SELECT 'silver_products' AS checked_table, 'prd_start_dt' AS checked_column, count(*) FILTER (WHERE prd_start_dt IS NULL)::BIGINT AS null_rows FROM silver_products
UNION ALL
SELECT 'silver_sales' AS checked_table, 'sls_ord_num' AS checked_column, count(*) FILTER (WHERE sls_ord_num IS NULL)::BIGINT AS null_rows FROM silver_sales
UNION ALL
SELECT 'silver_sales' AS checked_table, 'sls_cust_id' AS checked_column, count(*) FILTER (WHERE sls_cust_id IS NULL)::BIGINT AS null_rows FROM silver_sales
UNION ALL
SELECT 'silver_demographics' AS checked_table, 'cid' AS checked_column, count(*) FILTER (WHERE cid IS NULL)::BIGINT AS null_rows FROM silver_demographics
UNION ALL
SELECT 'silver_locations' AS checked_table, 'cid' AS checked_column, count(*) FILTER (WHERE cid IS NULL)::BIGINT AS null_rows FROM silver_locations
UNION ALL
SELECT 'silver_categories' AS checked_table, 'id' AS checked_column, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_rows FROM silver_categories
UNION ALL
SELECT 'dim_customers' AS checked_table, 'customer_key' AS checked_column, count(*) FILTER (WHERE customer_key IS NULL)::BIGINT AS null_rows FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS checked_table, 'customer_id' AS checked_column, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_rows FROM dim_customers
UNION ALL
SELECT 'dim_products' AS checked_table, 'product_key' AS checked_column, count(*) FILTER (WHERE product_key IS NULL)::BIGINT AS null_rows FROM dim_products
UNION ALL
SELECT 'dim_products' AS checked_table, 'product_id' AS checked_column, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_rows FROM dim_products
UNION ALL
SELECT 'fact_sales' AS checked_table, 'order_number' AS checked_column, count(*) FILTER (WHERE order_number IS NULL)::BIGINT AS null_rows FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS checked_table, 'product_key' AS checked_column, count(*) FILTER (WHERE product_key IS NULL)::BIGINT AS null_rows FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS checked_table, 'customer_key' AS checked_column, count(*) FILTER (WHERE customer_key IS NULL)::BIGINT AS null_rows FROM fact_sales
UNION ALL
SELECT 'customer_insights' AS checked_table, 'customer_key' AS checked_column, count(*) FILTER (WHERE customer_key IS NULL)::BIGINT AS null_rows FROM customer_insights
UNION ALL
SELECT 'product_insights' AS checked_table, 'product_key' AS checked_column, count(*) FILTER (WHERE product_key IS NULL)::BIGINT AS null_rows FROM product_insights
