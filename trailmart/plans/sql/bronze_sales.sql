-- Reference SQL: the bronze_sales table after replaying every load batch.
SELECT * FROM bronze_sales
