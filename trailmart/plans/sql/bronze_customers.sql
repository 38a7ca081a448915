-- Reference SQL: the bronze_customers table after replaying every load batch.
SELECT * FROM bronze_customers
