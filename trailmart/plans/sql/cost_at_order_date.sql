-- Reference SQL: profit costed with the version valid on the order date.
, numbered AS (
  SELECT row_number() OVER () AS line, * FROM silver_sales
), matched AS (
  SELECT s.line, first(v.prd_cost ORDER BY v.prd_start_dt DESC NULLS LAST, v.prd_id DESC NULLS LAST, v.prd_cost DESC NULLS LAST) AS cost
  FROM numbered s JOIN silver_products v
    ON v.sls_prd_key = s.sls_prd_key AND s.sls_order_dt IS NOT NULL AND coalesce(v.prd_start_dt <= s.sls_order_dt, true)
  GROUP BY ALL
)
SELECT sls_prd_key AS product_number, date_trunc('month', sls_order_dt)::DATE AS month, sum(sls_sales)::BIGINT AS total_sales,
       sum(sls_quantity)::BIGINT AS total_quantity, sum(sls_quantity * cost)::BIGINT AS total_cost,
       (sum(sls_sales) - sum(sls_quantity * cost))::BIGINT AS gross_profit, count(*) FILTER (m.line IS NULL) AS uncosted_lines
FROM numbered LEFT JOIN matched m USING (line) GROUP BY ALL
