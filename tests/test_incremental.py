"""Watermarks, keyed merges and the one-pass replay of load batches."""

import datetime as dt

from pyspark.sql import functions as F

from trailmart.operators.incremental import (
    BATCH_DAY,
    accepted_rows,
    keep_latest_batch,
    late_rows,
    new_rows,
    upsert,
    with_batch_day,
)
from trailmart.plans.bronze import bronze_increment, bronze_table
from trailmart.sources.feeds import CUSTOMER_LOCATION, LOCATIONS

UTC = dt.timezone.utc


def ts(day, hour, minute=0):
    return dt.datetime(2025, 7, day, hour, minute, tzinfo=UTC)


def path(day, name="f"):
    return f"/landing/customer_location/2025-07-{day:02d}/{name}.csv"


def rows_of(df, *cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)


def test_new_rows_keeps_only_rows_after_the_target_maximum(spark):
    target = spark.createDataFrame([(ts(1, 10),)], "ingestion_timestamp timestamp")
    source = spark.createDataFrame([(ts(1, 9),), (ts(1, 10),), (ts(1, 11),)], "ingestion_timestamp timestamp")
    assert [r[0] for r in new_rows(source, target).collect()] == [ts(1, 11).replace(tzinfo=None)]
    assert new_rows(source, None).count() == 3
    empty = target.limit(0)
    assert new_rows(source, empty).count() == 3


def test_upsert_replaces_matching_keys_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (None, "b")], "k long, v string")
    batch = spark.createDataFrame([(1, "c"), (None, "d")], "k long, v string")
    assert rows_of(upsert(target, batch, ["k"]), "k", "v") == sorted([(1, "c"), (None, "b"), (None, "d")], key=repr)


def locations(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_LOCATION)


def test_watermark_skips_late_rows_of_later_batches(spark):
    feed = locations(spark, [
        ("A", "US", ts(1, 10), path(1)), ("B", "DE", ts(1, 12), path(1)),
        ("C", "FR", ts(1, 11), path(2)),   # late: older than 12:00 of day 1
        ("D", "FR", ts(2, 9), path(2)),
        ("E", "FR", ts(2, 9), path(3)),    # equal to the watermark: skipped
        ("F", "FR", ts(3, 1), path(3)),
    ])
    accepted = accepted_rows(with_batch_day(feed))
    assert sorted(r.cid for r in accepted.collect()) == ["A", "B", "D", "F"]
    report = {r[BATCH_DAY].day: r for r in late_rows(with_batch_day(feed)).collect()}
    assert report[1].skipped_rows == 0 and report[1].watermark is None
    assert report[2].skipped_rows == 1 and report[2].oldest_skipped_stamp == ts(1, 11).replace(tzinfo=None)
    assert report[3].skipped_rows == 1 and report[3].watermark == ts(2, 9).replace(tzinfo=None)


def test_latest_batch_wins_per_key_and_repeats_are_kept(spark):
    feed = locations(spark, [
        ("A", "US", ts(1, 1), path(1)), ("A", "US", ts(1, 1), path(1)),
        ("A", "DE", ts(2, 1), path(2)), ("A", "DE", ts(2, 1), path(2)),
        (None, "x", ts(1, 1), path(1)), (None, "y", ts(2, 1), path(2)),
        ("B", "FR", ts(1, 2), path(1)),
    ])
    got = rows_of(bronze_table(feed, LOCATIONS), "cid", "cntry")
    assert got == sorted([("A", "DE"), ("A", "DE"), (None, "x"), (None, "y"), ("B", "FR")], key=repr)


def test_keys_compare_exactly(spark):
    feed = locations(spark, [("A ", "US", ts(1, 1), path(1)), ("A", "DE", ts(2, 1), path(2))])
    assert len(bronze_table(feed, LOCATIONS).collect()) == 2


def test_one_pass_replay_equals_loading_batch_by_batch(spark):
    rows = []
    for day in range(1, 7):
        for i in range(12):
            key = None if i == 11 else f"K{(i * day) % 7}"
            stamp = ts(day, 3, i) if i != 5 else ts(max(day - 1, 1), 1)   # some late rows
            rows.append((key, f"c{day}-{i}", stamp, path(day, f"f{i % 2}")))
        rows.append(rows[-2])  # an exact repeat
    feed = locations(spark, rows)
    target = None
    for day in range(1, 7):
        batch = feed.where(F.col("file_path").contains(f"2025-07-{day:02d}"))
        target = bronze_increment(target, batch, LOCATIONS).checkpoint()
        replay = bronze_increment(target, batch, LOCATIONS)
        assert rows_of(replay, "cid", "cntry") == rows_of(target, "cid", "cntry"), "replaying a batch changed the table"
    assert rows_of(target, "cid", "cntry", "file_path") == rows_of(bronze_table(feed, LOCATIONS), "cid", "cntry", "file_path")


def test_keep_latest_batch_accepts_any_sortable_batch_column(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b"), ("k", 2, "c")], "k string, b int, v string")
    assert sorted(r.v for r in keep_latest_batch(df, ["k"], "b").collect()) == ["b", "c"]


def test_rows_whose_keys_come_in_one_batch_stay_where_they_are(spark):
    rows = spark.range(0, 4000, numPartitions=4).select(
        F.when(F.col("id") % 100 != 0, F.col("id")).alias("k"), (F.col("id") % 3).alias("b"), F.spark_partition_id().alias("read_in"))
    again = spark.createDataFrame([(7, 5, -1), (8, 0, -1)], rows.schema)
    out = keep_latest_batch(rows.unionByName(again), ["k"], "b").withColumn("found_in", F.spark_partition_id()).collect()
    assert len(out) == 4000
    assert [r.b for r in out if r.k == 7] == [5] and [r.b for r in out if r.k == 8] == [2]
    moved = [r.k for r in out if r.read_in != r.found_in]
    assert set(moved) <= {7, 8}
