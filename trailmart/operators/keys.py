"""Dense surrogate keys 1..N in a global order, without a one-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.session import materialize


def dense_keys(df: DataFrame, order: Sequence[Column], key_col: str) -> DataFrame:
    """Number the rows 1..N by ``order`` and put the key first.

    ``row_number()`` over an unpartitioned window moves every row into one
    task. Instead the rows are range-partitioned and sorted, each row records
    its partition and position, and a per-partition count (one row per
    partition) gives each partition's offset. The tagged rows are written
    out first, because range bounds come from sampling and must not change
    between the count and the numbering.
    """
    part, pos = "_key_part", "_key_pos"
    tagged = materialize(df.orderBy(*order)
                         .withColumn(part, F.spark_partition_id())
                         .withColumn(pos, F.monotonically_increasing_id()), key_col)
    counts = tagged.groupBy(part).agg(F.count(F.lit(1)).alias("_n"), F.min(pos).alias("_first"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count.
    keyed = tagged.join(F.broadcast(offsets), part).withColumn(
        key_col, (F.col("_offset") + F.col(pos) - F.col("_first") + 1).cast("long"))
    return keyed.select(key_col, *df.columns)
