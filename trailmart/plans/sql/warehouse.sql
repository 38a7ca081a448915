-- Reference SQL (DuckDB) for the warehouse chain: raw feeds -> accepted batch rows -> bronze,
-- silver -> dimensions and fact. Common table expressions only; each query file selects from them.
-- {as_of} and {run_ts} are literals filled in by trailmart.plans.oracle.
cust_b AS (SELECT *, regexp_extract(file_path, '/(\d{4}-\d{2}-\d{2})/', 1)::DATE AS bday FROM customer_information),
prod_b AS (SELECT *, regexp_extract(file_path, '/(\d{4}-\d{2}-\d{2})/', 1)::DATE AS bday FROM product_information),
sale_b AS (SELECT *, regexp_extract(file_path, '/(\d{4}-\d{2}-\d{2})/', 1)::DATE AS bday FROM sales_details),
demo_b AS (SELECT *, regexp_extract(file_path, '/(\d{4}-\d{2}-\d{2})/', 1)::DATE AS bday FROM customer_extras),
loc_b AS (SELECT *, regexp_extract(file_path, '/(\d{4}-\d{2}-\d{2})/', 1)::DATE AS bday FROM customer_location),
cat_b AS (SELECT *, regexp_extract(file_path, '/(\d{4}-\d{2}-\d{2})/', 1)::DATE AS bday FROM product_category),
cust_w AS (SELECT bday, max(max(ingestion_timestamp)) OVER (ORDER BY bday ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM cust_b GROUP BY bday),
prod_w AS (SELECT bday, max(max(ingestion_timestamp)) OVER (ORDER BY bday ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM prod_b GROUP BY bday),
sale_w AS (SELECT bday, max(max(ingestion_timestamp)) OVER (ORDER BY bday ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM sale_b GROUP BY bday),
demo_w AS (SELECT bday, max(max(ingestion_timestamp)) OVER (ORDER BY bday ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM demo_b GROUP BY bday),
loc_w AS (SELECT bday, max(max(ingestion_timestamp)) OVER (ORDER BY bday ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM loc_b GROUP BY bday),
cat_w AS (SELECT bday, max(max(ingestion_timestamp)) OVER (ORDER BY bday ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM cat_b GROUP BY bday),
cust_a AS (SELECT b.* FROM cust_b b JOIN cust_w w USING (bday) WHERE w.wm IS NULL OR b.ingestion_timestamp > w.wm),
prod_a AS (SELECT b.* FROM prod_b b JOIN prod_w w USING (bday) WHERE w.wm IS NULL OR b.ingestion_timestamp > w.wm),
sale_a AS (SELECT b.* FROM sale_b b JOIN sale_w w USING (bday) WHERE w.wm IS NULL OR b.ingestion_timestamp > w.wm),
demo_a AS (SELECT b.* FROM demo_b b JOIN demo_w w USING (bday) WHERE w.wm IS NULL OR b.ingestion_timestamp > w.wm),
loc_a AS (SELECT b.* FROM loc_b b JOIN loc_w w USING (bday) WHERE w.wm IS NULL OR b.ingestion_timestamp > w.wm),
cat_a AS (SELECT b.* FROM cat_b b JOIN cat_w w USING (bday) WHERE w.wm IS NULL OR b.ingestion_timestamp > w.wm),
bronze_customers AS (
  SELECT * EXCLUDE (bday) FROM cust_a a
  WHERE a.cst_id IS NULL OR a.bday = (SELECT max(x.bday) FROM cust_a x WHERE x.cst_id = a.cst_id)),
bronze_products AS (
  SELECT * EXCLUDE (bday) FROM prod_a a
  WHERE a.prd_id IS NULL OR a.bday = (SELECT max(x.bday) FROM prod_a x WHERE x.prd_id = a.prd_id)),
bronze_sales AS (
  SELECT * EXCLUDE (bday) FROM sale_a a
  WHERE a.sls_ord_num IS NULL OR a.sls_prd_key IS NULL
     OR a.bday = (SELECT max(x.bday) FROM sale_a x WHERE x.sls_ord_num = a.sls_ord_num AND x.sls_prd_key = a.sls_prd_key)),
bronze_demographics AS (
  SELECT * EXCLUDE (bday) FROM demo_a a
  WHERE a.cid IS NULL OR a.bday = (SELECT max(x.bday) FROM demo_a x WHERE x.cid = a.cid)),
bronze_locations AS (
  SELECT * EXCLUDE (bday) FROM loc_a a
  WHERE a.cid IS NULL OR a.bday = (SELECT max(x.bday) FROM loc_a x WHERE x.cid = a.cid)),
bronze_categories AS (
  SELECT * EXCLUDE (bday) FROM cat_a a
  WHERE a.id IS NULL OR a.bday = (SELECT max(x.bday) FROM cat_a x WHERE x.id = a.id)),
cust_pick AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY bday DESC, cst_create_date DESC NULLS LAST,
      ingestion_timestamp DESC, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
      cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM cust_a WHERE cst_id IS NOT NULL),
silver_customers AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS cst_gndr,
    coalesce(cst_create_date, DATE '{as_of}') AS cst_create_date, ingestion_timestamp
  FROM cust_pick WHERE rn = 1),
prod_clean AS (
  SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS sls_prd_key, prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
      WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS prd_line,
    prd_start_dt, ingestion_timestamp, prd_key
  FROM bronze_products),
silver_products AS (
  SELECT prd_id, cat_id, sls_prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
    (lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) - 1)::DATE AS prd_end_dt,
    ingestion_timestamp
  FROM prod_clean),
sale_clean AS (
  SELECT trim(sls_ord_num, ' ') AS sls_ord_num, trim(sls_prd_key, ' ') AS sls_prd_key, sls_cust_id,
    CASE WHEN length(sls_order_dt::VARCHAR) = 8 THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_order_dt,
    CASE WHEN length(sls_ship_dt::VARCHAR) = 8 THEN try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_ship_dt,
    CASE WHEN length(sls_due_dt::VARCHAR) = 8 THEN try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_due_dt,
    sls_sales, sls_quantity, sls_price, ingestion_timestamp, bday
  FROM sale_a),
silver_sales AS (
  SELECT * EXCLUDE (bday) FROM sale_clean a
  WHERE a.sls_ord_num IS NULL OR a.sls_prd_key IS NULL
     OR a.bday = (SELECT max(x.bday) FROM sale_clean x WHERE x.sls_ord_num = a.sls_ord_num AND x.sls_prd_key = a.sls_prd_key)),
demo_clean AS (
  SELECT CASE WHEN cid LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate > DATE '2025-05-06' THEN NULL ELSE bdate END AS bdate,
    CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS gen,
    TIMESTAMPTZ '{run_ts}' AS dwh_create_date, ingestion_timestamp, bday
  FROM demo_a),
silver_demographics AS (
  SELECT * EXCLUDE (bday) FROM demo_clean a
  WHERE a.cid IS NULL OR a.bday = (SELECT max(x.bday) FROM demo_clean x WHERE x.cid = a.cid)),
loc_clean AS (
  SELECT replace(cid, '-', '') AS cid,
    CASE WHEN upper(trim(cntry, ' ')) IN ('USA', 'US', 'UNITED STATUS') THEN 'United States'
         WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
         WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'Unknown' ELSE cntry END AS cntry,
    TIMESTAMPTZ '{run_ts}' AS dwh_create_date, ingestion_timestamp, bday
  FROM loc_a),
silver_locations AS (
  SELECT * EXCLUDE (bday) FROM loc_clean a
  WHERE a.cid IS NULL OR a.bday = (SELECT max(x.bday) FROM loc_clean x WHERE x.cid = a.cid)),
cat_clean AS (
  SELECT trim(id, ' ') AS id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat, trim(maintenance, ' ') AS maintenance,
    TIMESTAMPTZ '{run_ts}' AS dwh_create_date, ingestion_timestamp, bday
  FROM cat_a),
silver_categories AS (
  SELECT * EXCLUDE (bday) FROM cat_clean a
  WHERE a.id IS NULL OR a.bday = (SELECT max(x.bday) FROM cat_clean x WHERE x.id = a.id)),
cust_dim_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
    CASE WHEN c.cst_gndr <> 'Unknown' THEN c.cst_gndr ELSE coalesce(d.gen, 'Unknown') END AS gender,
    d.bdate AS birth_date, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON c.cst_key = d.cid
  LEFT JOIN silver_locations l ON c.cst_key = l.cid),
dim_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
      last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST,
      birth_date NULLS FIRST, create_date NULLS FIRST)::BIGINT AS customer_key, *
  FROM cust_dim_rows),
prod_dim_rows AS (
  SELECT p.prd_id AS product_id, p.sls_prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
    c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS product_cost, p.prd_line AS product_line,
    p.prd_start_dt AS start_date
  FROM silver_products p LEFT JOIN silver_categories c ON p.cat_id = c.id
  WHERE p.prd_end_dt IS NULL),
dim_products AS (
  SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
      product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
      maintenance NULLS FIRST, product_cost NULLS FIRST, product_line NULLS FIRST)::BIGINT AS product_key, *
  FROM prod_dim_rows),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_cust_id AS customer_id,
    s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
    s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON p.product_number = s.sls_prd_key
  LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id),
fp AS (
  SELECT f.*, p.product_name, p.category, p.subcategory, p.product_line, p.maintenance, p.product_cost, p.start_date
  FROM fact_sales f LEFT JOIN dim_products p USING (product_key)),
fpc AS (
  SELECT fp.*, c.country, c.marital_status FROM fp LEFT JOIN dim_customers c USING (customer_key))
