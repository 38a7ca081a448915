"""Column expressions shared by the cleaning steps and reports."""

from trailmart.functions.columns import (
    arrival_day,
    decode,
    months_between_rounded,
    parse_yyyymmdd,
    safe_divide,
)

__all__ = [
    "arrival_day",
    "decode",
    "months_between_rounded",
    "parse_yyyymmdd",
    "safe_divide",
]
