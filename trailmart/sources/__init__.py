"""Readers for the raw CRM/ERP feeds and the landing folder."""
