-- Reference SQL: the silver_customers table after replaying every load batch.
SELECT * FROM silver_customers
