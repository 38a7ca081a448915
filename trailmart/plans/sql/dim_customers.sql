-- Reference SQL: the dim_customers table after replaying every load batch.
SELECT * FROM dim_customers
