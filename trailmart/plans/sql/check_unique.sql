-- Reference SQL: repeated values of the declared unique columns.
SELECT 'silver_customers' AS checked_table, 'cst_id' AS checked_column, cst_id::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM silver_customers WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1
UNION ALL
SELECT 'silver_products' AS checked_table, 'prd_id' AS checked_column, prd_id::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM silver_products WHERE prd_id IS NOT NULL GROUP BY prd_id HAVING count(*) > 1
UNION ALL
SELECT 'silver_demographics' AS checked_table, 'cid' AS checked_column, cid::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM silver_demographics WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'silver_locations' AS checked_table, 'cid' AS checked_column, cid::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM silver_locations WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'silver_categories' AS checked_table, 'id' AS checked_column, id::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM silver_categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers' AS checked_table, 'customer_key' AS checked_column, customer_key::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products' AS checked_table, 'product_key' AS checked_column, product_key::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'customer_insights' AS checked_table, 'customer_key' AS checked_column, customer_key::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM customer_insights WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'product_insights' AS checked_table, 'product_key' AS checked_column, product_key::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM product_insights WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
