-- Reference SQL: the bronze_products table after replaying every load batch.
SELECT * FROM bronze_products
