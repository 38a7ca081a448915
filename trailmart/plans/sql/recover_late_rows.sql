-- Reference SQL: rows skipped as late, those that a repair merges, and the bronze rows after it.
, cust_late AS (SELECT b.* FROM cust_b b JOIN cust_w w USING (bday) WHERE b.ingestion_timestamp <= w.wm),
cust_saved AS (
  SELECT * FROM cust_late l
  WHERE NOT EXISTS (SELECT 1 FROM bronze_customers t WHERE t.cst_id = l.cst_id AND t.ingestion_timestamp >= l.ingestion_timestamp)
    AND NOT EXISTS (SELECT 1 FROM cust_late o WHERE o.cst_id = l.cst_id AND o.ingestion_timestamp > l.ingestion_timestamp)),
prod_late AS (SELECT b.* FROM prod_b b JOIN prod_w w USING (bday) WHERE b.ingestion_timestamp <= w.wm),
prod_saved AS (
  SELECT * FROM prod_late l
  WHERE NOT EXISTS (SELECT 1 FROM bronze_products t WHERE t.prd_id = l.prd_id AND t.ingestion_timestamp >= l.ingestion_timestamp)
    AND NOT EXISTS (SELECT 1 FROM prod_late o WHERE o.prd_id = l.prd_id AND o.ingestion_timestamp > l.ingestion_timestamp)),
sale_late AS (SELECT b.* FROM sale_b b JOIN sale_w w USING (bday) WHERE b.ingestion_timestamp <= w.wm),
sale_saved AS (
  SELECT * FROM sale_late l
  WHERE NOT EXISTS (SELECT 1 FROM bronze_sales t WHERE t.sls_ord_num = l.sls_ord_num AND t.sls_prd_key = l.sls_prd_key AND t.ingestion_timestamp >= l.ingestion_timestamp)
    AND NOT EXISTS (SELECT 1 FROM sale_late o WHERE o.sls_ord_num = l.sls_ord_num AND o.sls_prd_key = l.sls_prd_key AND o.ingestion_timestamp > l.ingestion_timestamp)),
demo_late AS (SELECT b.* FROM demo_b b JOIN demo_w w USING (bday) WHERE b.ingestion_timestamp <= w.wm),
demo_saved AS (
  SELECT * FROM demo_late l
  WHERE NOT EXISTS (SELECT 1 FROM bronze_demographics t WHERE t.cid = l.cid AND t.ingestion_timestamp >= l.ingestion_timestamp)
    AND NOT EXISTS (SELECT 1 FROM demo_late o WHERE o.cid = l.cid AND o.ingestion_timestamp > l.ingestion_timestamp)),
loc_late AS (SELECT b.* FROM loc_b b JOIN loc_w w USING (bday) WHERE b.ingestion_timestamp <= w.wm),
loc_saved AS (
  SELECT * FROM loc_late l
  WHERE NOT EXISTS (SELECT 1 FROM bronze_locations t WHERE t.cid = l.cid AND t.ingestion_timestamp >= l.ingestion_timestamp)
    AND NOT EXISTS (SELECT 1 FROM loc_late o WHERE o.cid = l.cid AND o.ingestion_timestamp > l.ingestion_timestamp)),
cat_late AS (SELECT b.* FROM cat_b b JOIN cat_w w USING (bday) WHERE b.ingestion_timestamp <= w.wm),
cat_saved AS (
  SELECT * FROM cat_late l
  WHERE NOT EXISTS (SELECT 1 FROM bronze_categories t WHERE t.id = l.id AND t.ingestion_timestamp >= l.ingestion_timestamp)
    AND NOT EXISTS (SELECT 1 FROM cat_late o WHERE o.id = l.id AND o.ingestion_timestamp > l.ingestion_timestamp))
SELECT feed, skipped_rows, recovered_rows, skipped_rows - recovered_rows AS obsolete_rows, kept_rows + recovered_rows AS bronze_rows
FROM (
  SELECT 'customer_information' AS feed, (SELECT count(*) FROM cust_late) AS skipped_rows, (SELECT count(*) FROM cust_saved) AS recovered_rows,
    (SELECT count(*) FROM bronze_customers t WHERE NOT EXISTS (SELECT 1 FROM cust_saved r WHERE r.cst_id = t.cst_id)) AS kept_rows
  UNION ALL
  SELECT 'product_information' AS feed, (SELECT count(*) FROM prod_late) AS skipped_rows, (SELECT count(*) FROM prod_saved) AS recovered_rows,
    (SELECT count(*) FROM bronze_products t WHERE NOT EXISTS (SELECT 1 FROM prod_saved r WHERE r.prd_id = t.prd_id)) AS kept_rows
  UNION ALL
  SELECT 'sales_details' AS feed, (SELECT count(*) FROM sale_late) AS skipped_rows, (SELECT count(*) FROM sale_saved) AS recovered_rows,
    (SELECT count(*) FROM bronze_sales t WHERE NOT EXISTS (SELECT 1 FROM sale_saved r WHERE r.sls_ord_num = t.sls_ord_num AND r.sls_prd_key = t.sls_prd_key)) AS kept_rows
  UNION ALL
  SELECT 'customer_extras' AS feed, (SELECT count(*) FROM demo_late) AS skipped_rows, (SELECT count(*) FROM demo_saved) AS recovered_rows,
    (SELECT count(*) FROM bronze_demographics t WHERE NOT EXISTS (SELECT 1 FROM demo_saved r WHERE r.cid = t.cid)) AS kept_rows
  UNION ALL
  SELECT 'customer_location' AS feed, (SELECT count(*) FROM loc_late) AS skipped_rows, (SELECT count(*) FROM loc_saved) AS recovered_rows,
    (SELECT count(*) FROM bronze_locations t WHERE NOT EXISTS (SELECT 1 FROM loc_saved r WHERE r.cid = t.cid)) AS kept_rows
  UNION ALL
  SELECT 'product_category' AS feed, (SELECT count(*) FROM cat_late) AS skipped_rows, (SELECT count(*) FROM cat_saved) AS recovered_rows,
    (SELECT count(*) FROM bronze_categories t WHERE NOT EXISTS (SELECT 1 FROM cat_saved r WHERE r.id = t.id)) AS kept_rows)
