"""Built-in column expressions, kept JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """``a /? b``: NULL when the divisor is 0 or NULL, never an ANSI error."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def parse_yyyymmdd(value: Column) -> Column:
    """Integer-coded ``yyyyMMdd`` to a date.

    NULL for NULL, 0, any value whose decimal text is not eight characters
    long, and any impossible calendar day such as 20230230. Integer
    arithmetic only, so no text is formatted or parsed per row: an eight
    character value is a positive eight-digit number (a negative one has at
    most seven digits), and the day must exist in its month.
    """
    v = value.cast("long")
    year = F.floor(v / 10000).cast("int")
    month = (F.floor(v / 100) % 100).cast("int")
    day = (v % 100).cast("int")
    first = F.make_date(year, month, F.lit(1))
    plausible = (v >= 10_000_000) & (v <= 99_999_999) & month.between(1, 12) & (day >= 1)
    return F.when(plausible, F.when(day <= F.dayofmonth(F.last_day(first)), F.date_add(first, day - 1)))


def arrival_day(file_path: Column) -> Column:
    """The ``yyyy-mm-dd`` arrival folder (the file's parent folder) of a landed file, as a date."""
    folder = F.substring_index(F.substring_index(file_path, "/", -2), "/", 1)
    return folder.try_cast("date")


def decode(code: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map an upper-cased, space-trimmed code through ``mapping``; anything else gives ``default``."""
    normalized = F.upper(F.trim(code))
    expr = None
    for raw, label in mapping.items():
        expr = (F.when(normalized == raw, label) if expr is None
                else expr.when(normalized == raw, label))
    return expr.otherwise(default)


def months_between_rounded(later: Column, earlier: Column) -> Column:
    """Whole months from ``earlier`` to ``later`` plus the day difference over 31.

    No fraction when both days are equal or both are month ends; the result
    is rounded half away from zero to an integer.
    """
    return F.round(F.months_between(later, earlier)).cast("int")
