-- Reference SQL: rows of every table a full refresh writes.
SELECT 'bronze_customers' AS table_name, count(*)::BIGINT AS rows FROM bronze_customers
UNION ALL
SELECT 'bronze_products' AS table_name, count(*)::BIGINT AS rows FROM bronze_products
UNION ALL
SELECT 'bronze_sales' AS table_name, count(*)::BIGINT AS rows FROM bronze_sales
UNION ALL
SELECT 'bronze_demographics' AS table_name, count(*)::BIGINT AS rows FROM bronze_demographics
UNION ALL
SELECT 'bronze_locations' AS table_name, count(*)::BIGINT AS rows FROM bronze_locations
UNION ALL
SELECT 'bronze_categories' AS table_name, count(*)::BIGINT AS rows FROM bronze_categories
UNION ALL
SELECT 'silver_customers' AS table_name, count(*)::BIGINT AS rows FROM silver_customers
UNION ALL
SELECT 'silver_products' AS table_name, count(*)::BIGINT AS rows FROM silver_products
UNION ALL
SELECT 'silver_sales' AS table_name, count(*)::BIGINT AS rows FROM silver_sales
UNION ALL
SELECT 'silver_demographics' AS table_name, count(*)::BIGINT AS rows FROM silver_demographics
UNION ALL
SELECT 'silver_locations' AS table_name, count(*)::BIGINT AS rows FROM silver_locations
UNION ALL
SELECT 'silver_categories' AS table_name, count(*)::BIGINT AS rows FROM silver_categories
UNION ALL
SELECT 'dim_customers' AS table_name, count(*)::BIGINT AS rows FROM dim_customers
UNION ALL
SELECT 'dim_products' AS table_name, count(*)::BIGINT AS rows FROM dim_products
UNION ALL
SELECT 'fact_sales' AS table_name, count(*)::BIGINT AS rows FROM fact_sales
