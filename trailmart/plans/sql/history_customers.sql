-- Reference SQL: one customer version per batch holding the id, valid until the id's next batch.
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, ingestion_timestamp,
  sha256(cst_id::VARCHAR || '|' || epoch_us(ingestion_timestamp)::VARCHAR) AS version_id,
  ingestion_timestamp AS valid_from,
  lead(ingestion_timestamp) OVER (PARTITION BY cst_id ORDER BY ingestion_timestamp) AS valid_to
FROM (SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
        CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END AS cst_marital_status,
        CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS cst_gndr,
        coalesce(cst_create_date, DATE '{as_of}') AS cst_create_date, ingestion_timestamp,
        row_number() OVER (PARTITION BY cst_id, bday ORDER BY cst_create_date DESC NULLS LAST, ingestion_timestamp DESC,
          cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
          cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
      FROM cust_a WHERE cst_id IS NOT NULL)
WHERE rn = 1
