"""Type-2 history: one version per key and stamp, valid until the next one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.operators.incremental import upsert

VALID_FROM, VALID_TO, VERSION_ID = "valid_from", "valid_to", "version_id"


def version_id(keys: Sequence[str], start_col: str = VALID_FROM):
    """A stable id for one version: a hash of its key and start stamp (microseconds since the epoch,
    so the id does not depend on the session time zone)."""
    return F.sha2(F.concat_ws("|", *[F.col(k).cast("string") for k in keys],
                              F.unix_micros(F.col(start_col)).cast("string")), 256)


def chain_versions(versions: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Close each version at the start of the next one of the same key.

    ``versions`` holds one row per opened version with ``valid_from`` set; the
    result adds ``version_id`` and ``valid_to`` (exclusive, NULL while open).
    The window holds the versions of one key, which grow with the number of
    load batches, not with the data.
    """
    w = Window.partitionBy(*keys).orderBy(VALID_FROM)
    return versions.select(
        *columns,
        version_id(keys).alias(VERSION_ID),
        F.col(VALID_FROM),
        F.lead(VALID_FROM).over(w).alias(VALID_TO),
    )


def snapshot_changes(history: DataFrame | None, current: DataFrame, keys: Sequence[str],
                     stamp_col: str = "ingestion_timestamp") -> DataFrame:
    """The versions that one snapshot run closes or opens; they replace those with the same ``version_id``.

    A key with no open version opens one at its stamp; a stamp strictly later
    than the open version's ``valid_from`` closes that version at the new stamp
    and opens another; otherwise nothing changes, even if values differ. Keys
    missing from ``current`` stay open. Rerunning on the same state is a no-op.
    ``current`` may hold several rows of a key, such as those of consecutive
    batches; each newer one opens a version that ends where the next begins.
    """
    columns = list(current.columns)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    current = current.where(present)
    opened = current.withColumn(VALID_FROM, F.col(stamp_col))
    if history is None:
        return chain_versions(opened, keys, columns)
    open_rows = history.where(F.col(VALID_TO).isNull())
    changes = (opened.join(open_rows.select(*keys, F.col(VALID_FROM).alias("_open_from")), on=list(keys), how="left")
               .where(F.col("_open_from").isNull() | (F.col(VALID_FROM) > F.col("_open_from")))
               .drop("_open_from"))
    closing = changes.groupBy(*keys).agg(F.min(VALID_FROM).alias("_close_at"))
    closed = open_rows.join(closing, on=list(keys)).withColumn(VALID_TO, F.col("_close_at")).drop("_close_at")
    return closed.unionByName(chain_versions(changes, keys, columns))


def snapshot_merge(history: DataFrame | None, current: DataFrame, keys: Sequence[str],
                   stamp_col: str = "ingestion_timestamp") -> DataFrame:
    """The whole history after one snapshot run (see ``snapshot_changes``)."""
    changes = snapshot_changes(history, current, keys, stamp_col)
    return changes if history is None else upsert(history, changes, [VERSION_ID])
