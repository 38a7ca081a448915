-- Reference SQL: landed sales lines that cannot be loaded.
SELECT file_path, line_no::INT AS line_no,
  CASE WHEN status = 'rejected' THEN 'rejected_header' WHEN bad_count THEN 'field_count' ELSE 'bad_number' END AS reason, line
FROM landing_classified
WHERE line_no <> 1 AND line <> '' AND (status = 'rejected' OR malformed)
