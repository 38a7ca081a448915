-- Reference SQL: the silver_locations table after replaying every load batch.
SELECT * FROM silver_locations
