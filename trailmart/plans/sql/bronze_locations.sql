-- Reference SQL: the bronze_locations table after replaying every load batch.
SELECT * FROM bronze_locations
