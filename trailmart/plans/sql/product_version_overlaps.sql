-- Reference SQL: product numbers with several current versions.
SELECT d.product_number, d.current_versions, d.product_ids, coalesce(s.n, 0)::BIGINT AS sales_lines,
  (coalesce(s.n, 0) * (d.current_versions - 1))::BIGINT AS extra_fact_rows
FROM (SELECT product_number, count(*)::BIGINT AS current_versions, count(DISTINCT product_id)::BIGINT AS product_ids
      FROM dim_products WHERE product_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d
LEFT JOIN (SELECT sls_prd_key, count(*) AS n FROM silver_sales GROUP BY 1) s ON s.sls_prd_key = d.product_number
