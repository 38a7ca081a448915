-- Reference SQL: the bronze_categories table after replaying every load batch.
SELECT * FROM bronze_categories
