-- Reference SQL: customer ids missing from at least one cleaned source.
SELECT customer_number, bool_or(src = 'crm') AS in_crm, bool_or(src = 'demo') AS in_demographics,
  bool_or(src = 'loc') AS in_location, count(*)::BIGINT AS source_rows
FROM (SELECT cst_key AS customer_number, 'crm' AS src FROM silver_customers
      UNION ALL SELECT cid, 'demo' FROM silver_demographics
      UNION ALL SELECT cid, 'loc' FROM silver_locations)
WHERE customer_number IS NOT NULL
GROUP BY customer_number
HAVING NOT (bool_or(src = 'crm') AND bool_or(src = 'demo') AND bool_or(src = 'loc'))
