-- Reference SQL: rows erased and left per table once customers are gone who neither joined nor bought for two years.
, last_orders AS (SELECT sls_cust_id, max(sls_order_dt) AS last_order FROM silver_sales GROUP BY 1),
judged AS (
  SELECT c.cst_id, regexp_replace(replace(trim(c.cst_key, ' '), '-', ''), '^(?i)NAS', '') AS person,
    greatest(c.cst_create_date, o.last_order) < DATE '{as_of}' - INTERVAL 24 MONTH AS gone
  FROM silver_customers c LEFT JOIN last_orders o ON o.sls_cust_id = c.cst_id),
ids AS (SELECT cst_id FROM judged WHERE gone),
persons AS (SELECT person FROM judged WHERE person IS NOT NULL GROUP BY 1 HAVING bool_and(gone)),
people AS (
  SELECT 'bronze_customers' AS table_name, cst_id, cst_key AS person_key FROM bronze_customers
  UNION ALL
  SELECT 'silver_customers' AS table_name, cst_id, cst_key AS person_key FROM silver_customers
  UNION ALL
  SELECT 'history_customers' AS table_name, cst_id, cst_key AS person_key FROM history_customers
  UNION ALL
  SELECT 'bronze_demographics', NULL, cid FROM bronze_demographics
  UNION ALL
  SELECT 'bronze_locations', NULL, cid FROM bronze_locations
  UNION ALL
  SELECT 'silver_demographics', NULL, cid FROM silver_demographics
  UNION ALL
  SELECT 'silver_locations', NULL, cid FROM silver_locations),
marked AS (
  SELECT table_name, coalesce(cst_id IN (SELECT cst_id FROM ids), false)
    OR coalesce(regexp_replace(replace(trim(person_key, ' '), '-', ''), '^(?i)NAS', '') IN (SELECT person FROM persons), false) AS erased
  FROM people)
SELECT table_name, count(*) FILTER (erased) AS erased_rows, count(*) FILTER (NOT erased) AS rows FROM marked GROUP BY 1
UNION ALL
SELECT 'bronze_sales', count(*) FILTER (sls_cust_id IN (SELECT cst_id FROM ids)), count(*) FROM bronze_sales
UNION ALL
SELECT 'silver_sales', count(*) FILTER (sls_cust_id IN (SELECT cst_id FROM ids)), count(*) FROM silver_sales
