-- Reference SQL: the silver_demographics table after replaying every load batch.
SELECT * FROM silver_demographics
