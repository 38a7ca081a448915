"""trailmart: a Spark-native sales and customer warehouse.

Raw CRM and ERP feeds are loaded incrementally into bronze tables, cleaned into
silver tables, modelled as a star schema (customer and product dimensions plus
an order-line sales fact) and served as reports, dashboard tables and data
checks. Every step is a plain function from DataFrames to a DataFrame, so the
whole plan is visible to Catalyst; only the refresh and the ingestion jobs
write to storage.
"""

__version__ = "0.1.0"
