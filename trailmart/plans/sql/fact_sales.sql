-- Reference SQL: the fact_sales table after replaying every load batch.
SELECT * FROM fact_sales
