"""What the stored warehouse writes, how it is repaired and compacted, and how it loads landed files."""

import dataclasses
import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trailmart.operators.incremental import overlay, recoverable_rows, upsert
from trailmart.plans import  refresh
from trailmart.sources.feeds import CATEGORIES, SALES, RawFeeds, read_raw_feeds

NOON = dt.datetime(2025, 7, 1, 12, tzinfo=dt.timezone.utc)
KEYED = "k int, v string, ingestion_timestamp timestamp, file_path string"


def bag(df):
    return Counter(map(tuple, df.collect()))


def files_below(folder):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names}


def test_overlaid_changes_equal_merges_one_after_another(spark):
    rows = [spark.createDataFrame(r, "k int, v string") for r in (
        [(1, "a"), (1, "b"), (2, "a"), (None, "a")], [(1, "c"), (3, "c"), (None, "c")], [(3, "d"), (3, "d"), (1, None)])]
    merged = upsert(upsert(rows[0], rows[1], ["k"]), rows[2], ["k"])
    assert bag(overlay(rows[0], rows[1:], ["k"])) == bag(merged)
    assert overlay(rows[0], [], ["k"]) is rows[0]


def test_a_small_batch_leaves_most_files_untouched(spark, data_root, scratch):
    feeds, target = read_raw_feeds(spark, f"{data_root}/sf0.001"), f"{scratch}/warehouse"
    refresh.refresh_warehouse(spark, feeds, target)
    before, rows = files_below(f"{target}/bronze_sales"), refresh.read_table(spark, target, "bronze_sales")
    latest, order = feeds.sales.agg(F.max("ingestion_timestamp")).first()[0], rows.where("sls_ord_num IS NOT NULL").first()
    correction = feeds.sales.where((F.col("sls_ord_num") == order.sls_ord_num) & (F.col("sls_prd_key") == order.sls_prd_key)).limit(1)
    correction = correction.withColumn("sls_quantity", F.lit(77).cast("long")).withColumn(
        "ingestion_timestamp", F.lit(latest + dt.timedelta(days=1)))
    want = bag(upsert(rows, correction, SALES.keys))
    refresh.refresh_warehouse(spark, dataclasses.replace(feeds, sales=feeds.sales.unionByName(correction)), target)
    after = files_below(f"{target}/bronze_sales")
    assert {path: after.get(path) for path in before} == before
    parts = refresh.committed_state(spark, target).parts["bronze_sales"]
    assert [p.rows for p in parts[1:]] == [1]
    assert bag(refresh.read_table(spark, target, "bronze_sales")) == want


def test_late_rows_are_recovered_unless_newer_data_came(spark):
    day = lambda n: NOON + dt.timedelta(days=n)
    target = spark.createDataFrame([(1, "held", day(5), "x"), (2, "held", day(2), "x"), (None, "held", day(5), "x")], KEYED)
    late = spark.createDataFrame([
        (1, "obsolete", day(4), "y"), (2, "older", day(3), "y"), (2, "newer", day(4), "y"), (2, "newer", day(4), "y"),
        (3, "unknown key", day(1), "y"), (None, "no key", day(1), "y")], KEYED)
    found = recoverable_rows(late, target, ["k"])
    assert sorted(r.v for r in found.collect()) == ["newer", "newer", "no key", "unknown key"]
    assert recoverable_rows(late, upsert(target, found, ["k"]), ["k"]).count() == 0


def land(root, feed, day, name, *lines):
    os.makedirs(f"{root}/{feed}/{day}", exist_ok=True)
    with open(f"{root}/{feed}/{day}/{name}.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


SALES_HEADER = ",".join(SALES.data_columns)
