-- Reference SQL: product versions, each with the date range silver held right after its batch.
SELECT prd_id, cat_id, sls_prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt, ingestion_timestamp,
  sha256(prd_id::VARCHAR || '|' || epoch_us(ingestion_timestamp)::VARCHAR) AS version_id,
  ingestion_timestamp AS valid_from,
  lead(ingestion_timestamp) OVER (PARTITION BY prd_id ORDER BY ingestion_timestamp) AS valid_to
FROM (
  SELECT *, row_number() OVER (PARTITION BY prd_id, ingestion_timestamp ORDER BY prd_end_dt DESC NULLS FIRST) AS rn
  FROM (
    SELECT r.*, (lead(r.prd_start_dt) OVER (PARTITION BY o.open_key, o.open_day
                   ORDER BY r.prd_start_dt ASC NULLS FIRST, r.prd_id ASC NULLS FIRST) - 1)::DATE AS prd_end_dt,
           o.open_day
    FROM (SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS sls_prd_key,
            prd_nm, coalesce(prd_cost, 0) AS prd_cost,
            CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
              WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS prd_line,
            prd_start_dt, ingestion_timestamp, prd_key, bday
          FROM prod_a) r
    LEFT JOIN (SELECT prd_id, bday, lead(bday) OVER (PARTITION BY prd_id ORDER BY bday) AS replaced_on
               FROM (SELECT DISTINCT prd_id, bday FROM prod_a WHERE prd_id IS NOT NULL)) l
      ON r.prd_id = l.prd_id AND r.bday = l.bday
    JOIN (SELECT DISTINCT prd_key AS open_key, bday AS open_day FROM prod_a WHERE prd_id IS NOT NULL) o
      ON r.prd_key IS NOT DISTINCT FROM o.open_key AND r.bday <= o.open_day
         AND (l.replaced_on IS NULL OR l.replaced_on > o.open_day))
  WHERE bday = open_day AND prd_id IS NOT NULL)
WHERE rn = 1
