"""A key holding a third of all rows is merged correctly without passing through one join partition."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from trailmart.operators.incremental import keep_latest_batch

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skew_settings(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_key_merge_is_correct_and_split(spark, skew_settings):
    n = 30_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 5000).cast("string")))
        .alias("k"),
        F.date_add(F.lit(dt.date(2025, 7, 1)), (F.col("id") % 7).cast("int")).alias("day"),
        F.col("id").alias("v"))
    rows = rows.unionByName(rows.limit(300).withColumn("k", F.lit(None).cast("string")))
    out = keep_latest_batch(rows, ["k"], "day", hot_key_rows=1000)
    got = [(r.k, r.v) for r in out.collect()]

    local = [(("HOT" if i % 3 == 0 else f"K{i % 5000}"), dt.date(2025, 7, 1) + dt.timedelta(days=i % 7), i)
             for i in range(n)]
    nulls = sorted((None, r.v) for r in rows.where("k IS NULL").collect())
    latest = {}
    for k, day, _ in local:
        latest[k] = max(latest.get(k, day), day)
    want = sorted(((k, v) for k, day, v in local if day == latest[k]), key=repr)
    assert sorted(got, key=repr) == sorted(want + nulls, key=repr)
    assert sum(1 for k, _ in got if k == "HOT") == sum(1 for k, _ in want if k == "HOT") > 1000

    # The hot key's rows are matched against a broadcast copy of its aggregate row.
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        out.explain()
    assert "BroadcastHashJoin" in plan.getvalue()


def test_attach_per_key_matches_a_plain_group_by(spark):
    from trailmart.operators.skew import attach_per_key

    rows = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).when(F.col("id") % 97 == 1, F.lit(None)).otherwise(F.col("id") % 300)
        .cast("long").alias("k"), (F.col("id") % 11).alias("x"))
    got = attach_per_key(rows, ["k"], [F.sum("x").alias("s"), F.countDistinct("x").alias("d")], hot_key_rows=500)
    want = rows.join(rows.where("k IS NOT NULL").groupBy("k").agg(F.sum("x").alias("s"), F.countDistinct("x").alias("d")),
                     "k", "left")
    assert sorted(map(tuple, got.select("k", "x", "s", "d").collect()), key=repr) == \
        sorted(map(tuple, want.select("k", "x", "s", "d").collect()), key=repr)
