"""Validity ranges of successive versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def close_date_ranges(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                      start_col: str, end_col: str) -> DataFrame:
    """Set ``end_col`` to the next version's start minus one day; NULL for the last version.

    Versions are grouped by ``group`` (NULL keys form one group) and ordered by ``order``.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(end_col, F.date_sub(F.lead(start_col).over(w), 1))
