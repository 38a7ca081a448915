-- Reference SQL: the bronze_demographics table after replaying every load batch.
SELECT * FROM bronze_demographics
