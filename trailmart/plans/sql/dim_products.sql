-- Reference SQL: the dim_products table after replaying every load batch.
SELECT * FROM dim_products
