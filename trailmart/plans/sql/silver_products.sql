-- Reference SQL: the silver_products table after replaying every load batch.
SELECT * FROM silver_products
