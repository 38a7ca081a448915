-- Reference SQL: header verdict and line counts per landed sales file.
SELECT file_path, any_value(status) AS header_status,
  count(*) FILTER (WHERE line_no <> 1 AND line <> '')::BIGINT AS body_lines,
  count(*) FILTER (WHERE line_no <> 1 AND line <> '' AND malformed)::BIGINT AS malformed_lines
FROM landing_classified GROUP BY file_path
