-- Reference SQL: rows per feed and arrival day that the incremental load skips.
SELECT feed, bday AS arrival_day, count(*)::BIGINT AS batch_rows,
  count(*) FILTER (WHERE wm IS NOT NULL AND NOT ingestion_timestamp > wm)::BIGINT AS skipped_rows,
  any_value(wm) AS watermark,
  min(ingestion_timestamp) FILTER (WHERE wm IS NOT NULL AND NOT ingestion_timestamp > wm) AS oldest_skipped_stamp
FROM (SELECT 'customer_information' AS feed, b.bday, b.ingestion_timestamp, w.wm FROM cust_b b JOIN cust_w w USING (bday)
      UNION ALL SELECT 'product_information', b.bday, b.ingestion_timestamp, w.wm FROM prod_b b JOIN prod_w w USING (bday)
      UNION ALL SELECT 'sales_details', b.bday, b.ingestion_timestamp, w.wm FROM sale_b b JOIN sale_w w USING (bday)
      UNION ALL SELECT 'customer_extras', b.bday, b.ingestion_timestamp, w.wm FROM demo_b b JOIN demo_w w USING (bday)
      UNION ALL SELECT 'customer_location', b.bday, b.ingestion_timestamp, w.wm FROM loc_b b JOIN loc_w w USING (bday)
      UNION ALL SELECT 'product_category', b.bday, b.ingestion_timestamp, w.wm FROM cat_b b JOIN cat_w w USING (bday))
GROUP BY feed, bday
