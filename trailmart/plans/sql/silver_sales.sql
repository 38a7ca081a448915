-- Reference SQL: the silver_sales table after replaying every load batch.
SELECT * FROM silver_sales
