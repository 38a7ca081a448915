"""Bronze loads: raw feed rows merged by their business key, columns unchanged.

A bronze table is the state a keyed merge reaches after loading the feed's
arrival-day batches in order from an empty target, accepting only rows newer
than everything loaded before (see ``trailmart.operators.incremental``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.operators.incremental import (
    BATCH_DAY,
    accepted_rows,
    keep_latest_batch,
    new_rows,
    upsert,
    with_batch_day,
)
from trailmart.sources.feeds import Feed


def accepted_feed_rows(raw: DataFrame, start_watermark: Column | None = None) -> DataFrame:
    """Raw rows that a batch-by-batch incremental load accepts, tagged with their batch day."""
    return accepted_rows(with_batch_day(raw), start_watermark)


def bronze_table(raw: DataFrame, feed: Feed) -> DataFrame:
    """The bronze table after replaying every batch of ``raw`` into an empty target."""
    merged = keep_latest_batch(accepted_feed_rows(raw), feed.keys)
    return merged.drop(BATCH_DAY)


def bronze_increment(target: DataFrame | None, raw_batches: DataFrame, feed: Feed) -> DataFrame:
    """One incremental run: merge the new batches of ``raw_batches`` into a stored target.

    Only rows stamped after the target's latest stamp are considered; when
    several new batches arrive at once each is checked against the batches
    before it, exactly as if they had been loaded one run at a time.
    """
    if target is None:
        return bronze_table(raw_batches, feed)
    fresh = new_rows(raw_batches, target)
    latest = target.select(F.max("ingestion_timestamp")).scalar()
    merged = keep_latest_batch(accepted_feed_rows(fresh, latest), feed.keys).drop(BATCH_DAY)
    return upsert(target, merged, feed.keys)
