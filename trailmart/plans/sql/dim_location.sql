-- Reference SQL: one keyed row per customer country.
SELECT row_number() OVER (ORDER BY country)::BIGINT AS location_key, country, count(*)::BIGINT AS customers
FROM dim_customers WHERE country IS NOT NULL GROUP BY country
