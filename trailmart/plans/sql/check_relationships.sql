-- Reference SQL: fact keys with no dimension row.
SELECT 'product_key' AS checked_column, x.product_key AS key_value, count(*)::BIGINT AS child_rows FROM fact_sales x WHERE x.product_key IS NOT NULL AND x.product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL) GROUP BY x.product_key
UNION ALL
SELECT 'customer_key' AS checked_column, x.customer_key AS key_value, count(*)::BIGINT AS child_rows FROM fact_sales x WHERE x.customer_key IS NOT NULL AND x.customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL) GROUP BY x.customer_key
