"""Warehouse jobs: bronze, silver, star schema, history, reports, dashboards and checks."""
