-- Reference SQL: the silver_categories table after replaying every load batch.
SELECT * FROM silver_categories
