"""Defaults shared by the warehouse jobs."""

from __future__ import annotations

import datetime as dt

# Reporting date used for ages, recency and imputed create dates.
DEFAULT_AS_OF = dt.date(2025, 8, 1)

# Stamp written into dwh_create_date by the ERP cleaning steps.
DEFAULT_RUN_TS = dt.datetime(2025, 8, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Birth dates after this day are treated as data-entry errors.
MAX_BIRTH_DATE = dt.date(2025, 5, 6)

# Code lists used by the cleaning rules (upper-cased, trimmed code -> label).
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Upper-cased, trimmed spellings that mean the United States ("UNITED STATUS" as delivered).
UNITED_STATES_SPELLINGS = ("USA", "US", "UNITED STATUS")
UNKNOWN = "Unknown"
