-- Reference SQL: values outside the allowed code lists.
SELECT 'silver_customers' AS checked_table, 'cst_marital_status' AS checked_column, cst_marital_status::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM silver_customers WHERE cst_marital_status IS NOT NULL AND cst_marital_status NOT IN ('Single', 'Married', 'Unknown') GROUP BY cst_marital_status
UNION ALL
SELECT 'silver_customers' AS checked_table, 'cst_gndr' AS checked_column, cst_gndr::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM silver_customers WHERE cst_gndr IS NOT NULL AND cst_gndr NOT IN ('Female', 'Male', 'Unknown') GROUP BY cst_gndr
UNION ALL
SELECT 'silver_demographics' AS checked_table, 'gen' AS checked_column, gen::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM silver_demographics WHERE gen IS NOT NULL AND gen NOT IN ('Female', 'Male', 'Unknown') GROUP BY gen
UNION ALL
SELECT 'dim_customers' AS checked_table, 'gender' AS checked_column, gender::VARCHAR AS value, count(*)::BIGINT AS occurrences FROM dim_customers WHERE gender IS NOT NULL AND gender NOT IN ('Female', 'Male', 'Unknown') GROUP BY gender
