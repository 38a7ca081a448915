"""Per-key aggregates joined back to every row, safe when one key holds a large share of the rows.

Adaptive execution splits a skewed partition only for shuffles it planned
itself between a sort-merge join and its inputs; an aggregate joined back to
its own input does not qualify, so a hot key would pass through one task.
Here the per-key aggregate also counts rows: a key that would fill more than
an average shuffle partition on its own is hot. There are never more such keys
than partitions, so they are broadcast and matched where their rows are read,
and those rows (like rows with a NULL key) are spread over salt values in the
shuffled join of the other keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def attach_per_key(rows: DataFrame, keys: Sequence[str], aggregates: Sequence[Column],
                   hot_key_rows: int | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """Add the named ``aggregates`` of each row's key to the row; NULL for rows with a NULL key.

    A key with more than ``hot_key_rows`` rows is hot, by default all rows
    divided by the shuffle partitions. The columns of ``lookup``, which has one
    row per key, come along with the aggregates.
    """
    columns = list(rows.columns)
    present = _all_present(keys)
    per_key = rows.where(present).groupBy(*keys).agg(*aggregates, F.count(F.lit(1)).alias("_key_rows"))
    if lookup is not None:
        per_key = per_key.join(lookup, on=list(keys), how="left")
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_rows = (F.lit(hot_key_rows) if hot_key_rows else
                rows.select(F.greatest(F.ceil(F.count(F.lit(1)) / partitions), F.lit(1))).scalar())
    names = [c for c in per_key.columns if c not in keys and c != "_key_rows"]
    hot = per_key.where(F.col("_key_rows") > hot_rows).select(
        *keys, *[F.col(n).alias(f"_hot_{n}") for n in names],
        F.ceil(F.col("_key_rows") / hot_rows).cast("long").alias("_salts"))
    cold = per_key.where(F.col("_key_rows") <= hot_rows).select(
        *keys, *names, F.lit(0).cast("long").alias("_salt"))
    tagged = rows.join(F.broadcast(hot), on=list(keys), how="left")
    # Rows with a NULL key match nothing; they spread over one salt per shuffle partition.
    buckets = F.coalesce(F.col("_salts"), F.lit(partitions)).cast("long")
    spread_out = F.col("_salts").isNotNull() | ~present
    salt = F.when(spread_out, F.pmod(F.xxhash64(*[F.col(c) for c in columns]), buckets) + 1).otherwise(0)
    joined = tagged.withColumn("_salt", salt.cast("long")).join(cold, on=[*keys, "_salt"], how="left")
    return joined.select(*columns, *[F.coalesce(F.col(f"_hot_{n}"), F.col(n)).alias(n) for n in names])
