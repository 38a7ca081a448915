"""Incremental loading: batch watermarks, keyed merges and their replay.

A raw feed arrives in batches, one per arrival-day folder. A batch row is
accepted only when its ``ingestion_timestamp`` is strictly later than every
stamp accepted from earlier batches (the first batch is accepted whole).
Accepted rows replace every target row with the same key; rows with a NULL
in any key column never match and are always kept; nothing is deleted.

Two forms are provided:

* ``new_rows`` + ``upsert`` perform one run against a stored target, the way
  a scheduled daily job does.
* ``accepted_rows`` + ``keep_latest_batch`` give the target after replaying
  any number of consecutive batches in one pass. Because the largest stamp of
  a batch is always accepted when it beats the watermark, the watermark of a
  batch is simply the largest stamp of all earlier batches, so the replay
  needs one small per-day aggregate instead of a loop over batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions import arrival_day
from trailmart.operators.skew import attach_per_key
from trailmart.session import materialize

BATCH_DAY = "_batch_day"
STAMP = "ingestion_timestamp"
# Size of the filter for keys that come in several batches, in words of 64 bits.
FILTER_WORDS = 1 << 20


def with_batch_day(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Tag each row with its load batch, the arrival-day folder of its file.

    A row whose path names no day belongs to the day it was stamped.
    """
    return df.withColumn(BATCH_DAY, F.coalesce(arrival_day(F.col(path_col)), F.to_date(STAMP)))


def batch_watermarks(batched: DataFrame, start_watermark: Column | None = None) -> DataFrame:
    """One row per batch: its row count, largest stamp and the watermark it is checked against.

    ``watermark`` is the largest stamp of all earlier batches (and of
    ``start_watermark``, the stored target's largest stamp, when given); it is
    NULL for the first batch of an empty target. The result has one row per
    arrival day, so its size is bounded by the calendar, not by the data.
    """
    per_day = batched.groupBy(BATCH_DAY).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.max(STAMP).alias("batch_max_stamp"),
    )
    earlier = Window.orderBy(BATCH_DAY).rowsBetween(Window.unboundedPreceding, -1)
    watermark = F.max("batch_max_stamp").over(earlier)
    if start_watermark is not None:
        watermark = F.greatest(watermark, start_watermark)
    return per_day.withColumn("watermark", watermark)


def accepted_rows(batched: DataFrame, start_watermark: Column | None = None) -> DataFrame:
    """Rows that pass their batch's watermark, still tagged with ``BATCH_DAY``."""
    marks = batch_watermarks(batched, start_watermark).select(BATCH_DAY, "watermark")
    # One row per arrival day: bounded by the calendar, safe to broadcast.
    joined = batched.join(F.broadcast(marks), BATCH_DAY)
    return joined.where(F.col("watermark").isNull() | (F.col(STAMP) > F.col("watermark"))).drop("watermark")


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _in_several_batches(rows: DataFrame, keys: Sequence[str], batch_col: str) -> DataFrame:
    """Add ``_repeated`` to each row: false only if all rows with its key are of one batch.

    Only hashes of the keys are shuffled. Those found in several batches set a
    bit each in a filter of at most ``FILTER_WORDS`` rows, which is stored and
    broadcast, so the rows stay where they are. A few other rows share a bit with them.
    """
    key, batch = F.xxhash64(*keys), F.col(batch_col)
    found = (rows.where(_all_present(keys)).groupBy(key.alias("_key"))
             .agg(F.min(batch).alias("_first"), F.max(batch).alias("_last"), F.bool_or(batch.isNull()).alias("_unknown"))
             .where((F.col("_first") < F.col("_last")) | F.col("_unknown")))

    def word(hashed: Column) -> Column:
        return F.pmod(F.shiftright(hashed, 6), F.lit(FILTER_WORDS))

    def bit(hashed: Column) -> Column:
        return hashed.bitwiseAND(F.lit(63)).cast("int")

    one = F.lit(1).cast("long")
    words = materialize(found.groupBy(word(F.col("_key")).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", one, bit(F.col("_key")))).alias("_bits")), "repeated-keys")
    tagged = rows.withColumn("_word", F.when(_all_present(keys), word(key))).join(F.broadcast(words), "_word", "left")
    return tagged.select(*rows.columns, (F.coalesce(F.getbit("_bits", bit(key)), F.lit(0)) == 1).alias("_repeated"))


def keep_latest_batch(rows: DataFrame, keys: Sequence[str], batch_col: str = BATCH_DAY,
                      hot_key_rows: int | None = None) -> DataFrame:
    """Rows of the latest batch that holds each key; rows with a NULL key are all kept.

    This is the state a keyed merge reaches after applying the batches in
    order. Most keys come in one batch only, and their rows are kept where they
    are. The rows of the others are stored apart; their latest batch comes from
    a partial (map-side) aggregate joined back to them with ``attach_per_key``, so
    a key holding a large share of the rows never passes through one task.
    """
    tagged = _in_several_batches(rows, keys, batch_col)
    repeated = materialize(tagged.where("_repeated").select(*rows.columns), "repeated-rows")
    attached = attach_per_key(repeated, keys, [F.max(batch_col).alias("_latest_batch")], hot_key_rows)
    latest = attached.where(F.col("_latest_batch").isNull() | (F.col(batch_col) == F.col("_latest_batch")))
    return tagged.where("NOT _repeated").select(*rows.columns).unionByName(latest.select(*rows.columns))


def new_rows(source: DataFrame, target: DataFrame | None, stamp_col: str = STAMP) -> DataFrame:
    """Rows of ``source`` stamped strictly after the target's latest stamp; all rows if there is none."""
    if target is None:
        return source
    latest = target.select(F.max(stamp_col)).scalar()
    return source.where(latest.isNull() | (F.col(stamp_col) > latest))


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed merge without deletes: batch rows replace every target row with the same key.

    Keys compare exactly; a NULL in any key column never matches, so such
    target rows stay and such batch rows are inserted.
    """
    if target is None:
        return batch
    batch_keys = batch.where(_all_present(keys)).select(*keys).distinct()
    kept = target.join(batch_keys, on=list(keys), how="left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def overlay(target: DataFrame, changes: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """The state of ``target`` after merging each set of changes in turn.

    The changes are first reduced to the last one of each key, so the target is
    joined once, with their keys only. A column that only some of the tables
    have reads as NULL in the others.
    """
    if not changes:
        return target
    latest = changes[0]
    if len(changes) > 1:
        numbered = [df.withColumn("_change", F.lit(i)) for i, df in enumerate(changes)]
        every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), numbered)
        latest = keep_latest_batch(every, keys, "_change").drop("_change")
    replaced = latest.where(_all_present(keys)).select(*keys).distinct()
    kept = target.join(replaced, on=list(keys), how="left_anti").select(*target.columns)
    return kept.unionByName(latest, allowMissingColumns=True)


def skipped_rows(batched: DataFrame) -> DataFrame:
    """The rows that ``accepted_rows`` leaves out: not newer than what earlier batches brought."""
    marks = batch_watermarks(batched).select(BATCH_DAY, "watermark")
    return batched.join(F.broadcast(marks), BATCH_DAY).where(F.col(STAMP) <= F.col("watermark")).drop("watermark")


def newer_than_target(rows: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that hold the newest values of their key.

    These are stamped later than every target row with the key, and no earlier
    than any other of ``rows`` with it. Rows with a NULL in the key match
    nothing and are all kept. Of the target, only the keys of ``rows`` are looked at.
    """
    newest = keep_latest_batch(rows, keys, STAMP)
    held = (target.join(newest.where(_all_present(keys)).select(*keys).distinct(), on=list(keys), how="left_semi")
            .groupBy(*keys).agg(F.max(STAMP).alias("_held_stamp")))
    return newest.join(held, on=list(keys), how="left").where(
        F.col("_held_stamp").isNull() | (F.col(STAMP) > F.col("_held_stamp"))).select(*rows.columns)


def recoverable_rows(late: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The late rows that a repair should merge: see ``newer_than_target``.

    Rows with a NULL in the key are left out if the target has such rows of the
    same file and stamp: files are late as a whole, so an earlier repair brought them.
    """
    repaired = target.where(~_all_present(keys)).select("file_path", STAMP).distinct().withColumn("_repaired", F.lit(True))
    found = newer_than_target(late, target, keys).join(repaired, ["file_path", STAMP], "left")
    return found.where(_all_present(keys) | F.col("_repaired").isNull()).select(*late.columns)


def late_rows(batched: DataFrame) -> DataFrame:
    """Per batch: rows, rows skipped as not newer than the watermark, the watermark and the oldest skipped stamp."""
    marks = batch_watermarks(batched).select(BATCH_DAY, "batch_rows", "watermark")
    skipped = F.col("watermark").isNotNull() & ~(F.col(STAMP) > F.col("watermark"))
    per_day = (batched.join(F.broadcast(marks.select(BATCH_DAY, "watermark")), BATCH_DAY)
               .groupBy(BATCH_DAY)
               .agg(F.count(F.when(skipped, 1)).alias("skipped_rows"),
                    F.min(F.when(skipped, F.col(STAMP))).alias("oldest_skipped_stamp")))
    return marks.join(per_day, BATCH_DAY)
