-- Reference SQL (DuckDB) for landed sales lines: each line with its file's header verdict and checks.
landing_headers AS (SELECT file_path, line AS header FROM landing_files WHERE line_no = 1),
landing_split AS (
  SELECT l.file_path, l.line_no, l.line, h.header,
    CASE WHEN h.header = 'sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price' THEN 'expected'
         WHEN h.header = 'sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price,sls_channel' THEN 'added_column'
         ELSE 'rejected' END AS status,
    string_split(l.line, ',') AS f, string_split(coalesce(h.header, ''), ',') AS names
  FROM landing_files l LEFT JOIN landing_headers h USING (file_path)),
landing_classified AS (
  SELECT *, len(f) <> len(names) AS bad_count,
    len(f) <> len(names) OR coalesce(list_bool_or(list_transform(range(1, least(len(f), len(names)) + 1),
      lambda i: names[i] IN ('sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price')
           AND regexp_replace(f[i], '^"(.*)"$', '\1') <> ''
           AND NOT regexp_matches(regexp_replace(f[i], '^"(.*)"$', '\1'), '^[+-]?[0-9]+$'))), false) AS malformed
  FROM landing_split)
