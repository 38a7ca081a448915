"""The scheduled refresh: incremental runs equal a one-shot build, reruns change nothing, stops are harmless."""

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from trailmart.functions import arrival_day
from trailmart.plans import history, refresh
from trailmart.plans.bronze import accepted_feed_rows
from trailmart.plans.warehouse import build_warehouse
from trailmart.sources.feeds import RawFeeds, read_raw_feeds

CUT = dt.date(2025, 7, 8)


def upto(feeds: RawFeeds, day) -> RawFeeds:
    keep = {name: df.where(arrival_day(F.col("file_path")) <= F.lit(day)) for name, df in feeds.by_feed().items()}
    return RawFeeds(keep["customer_information"], keep["product_information"], keep["sales_details"],
                    keep["customer_extras"], keep["customer_location"], keep["product_category"])


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_incremental_refresh_matches_a_full_rebuild(spark, data_root, scratch):
    feeds = read_raw_feeds(spark, f"{data_root}/odd")
    target = f"{scratch}/warehouse"
    refresh.refresh_warehouse(spark, upto(feeds, CUT), target)
    first_run = refresh.committed_state(spark, target).run_id
    # A stopped second run leaves a partial table behind; the next run overwrites it.
    spark.range(3).write.parquet(f"{target}/bronze_sales/run={first_run + 1}")
    counts = {r.table_name: r.rows for r in refresh.refresh_warehouse(spark, feeds, target).collect()}
    state = refresh.committed_state(spark, target)
    assert state.run_id == first_run + 1

    full = build_warehouse(feeds, store=False)
    for name, df in full.tables().items():
        stored = refresh.read_table(spark, target, name)
        if name in ("dim_customers", "dim_products", "fact_sales"):
            assert bag(stored) == bag(df), name
        else:
            assert bag(stored.select(*df.columns)) == bag(df), name
        assert counts[name] == df.count()

    again = {r.table_name: r.rows for r in refresh.refresh_warehouse(spark, feeds, target).collect()}
    assert again == counts and refresh.committed_state(spark, target).run_id == state.run_id
    assert os.path.isdir(f"{target}/_commits")


def test_stored_histories_equal_the_replay_of_all_batches(spark, data_root, scratch):
    feeds = read_raw_feeds(spark, f"{data_root}/odd")
    target = f"{scratch}/warehouse"
    replays = {"history_customers": history.history_customers(accepted_feed_rows(feeds.customers)),
               "history_products": history.history_products(accepted_feed_rows(feeds.products))}
    for part in (upto(feeds, dt.date(2025, 7, 3)), upto(feeds, CUT), feeds, feeds):
        refresh.refresh_warehouse(spark, part, target)
    assert refresh.committed_state(spark, target).run_id == 3
    for name, replay in replays.items():
        stored = refresh.read_table(spark, target, name).select(*replay.columns)
        assert stored.where("valid_to IS NOT NULL").count() > 0
        assert bag(stored) == bag(replay), name


def test_a_refresh_after_a_single_feed_was_loaded_rebuilds_the_star_schema(spark, data_root, scratch):
    feeds = read_raw_feeds(spark, f"{data_root}/odd")
    target = f"{scratch}/warehouse"
    refresh.refresh_warehouse(spark, upto(feeds, CUT), target)
    refresh.load_feeds(spark, {name: df for name, df in feeds.by_feed().items() if name == "sales_details"}, target)
    refresh.refresh_warehouse(spark, dataclasses.replace(upto(feeds, CUT), sales=feeds.sales), target)
    sales, fact = (refresh.read_table(spark, target, name) for name in ("silver_sales", "fact_sales"))
    assert {r[0] for r in sales.select("sls_ord_num").collect()} == {r[0] for r in fact.select("order_number").collect()}


def test_files_that_land_on_or_before_a_loaded_day_are_merged(spark, data_root, scratch):
    feeds = read_raw_feeds(spark, f"{data_root}/sf0.001")
    stamp, day = F.col("ingestion_timestamp"), arrival_day(F.col("file_path"))
    first = upto(feeds, CUT)
    refresh.refresh_warehouse(spark, first, f"{scratch}/warehouse")
    loaded = refresh.read_table(spark, f"{scratch}/warehouse", "bronze_categories")
    latest = loaded.agg(F.max(stamp)).first()[0]
    # Two made-up rows stamped after everything loaded: one in the folder of a loaded day, one without a day.
    sample = first.categories.where(day.isNotNull()).limit(1)
    added = [sample.withColumn("id", F.lit(name)).withColumn("file_path", path)
             .withColumn("ingestion_timestamp", F.lit(latest) + F.expr("INTERVAL 1 SECOND"))
             for name, path in (("same day", F.col("file_path")), ("no day", F.lit("/landing/categories.csv")))]
    more = first.categories.unionByName(added[0]).unionByName(added[1])
    refresh.refresh_warehouse(spark, dataclasses.replace(first, categories=more), f"{scratch}/warehouse")
    ids = {r.id for r in refresh.read_table(spark, f"{scratch}/warehouse", "bronze_categories").collect()}
    assert {"same day", "no day"} <= ids and ids == {r.id for r in loaded.collect()} | {"same day", "no day"}


def test_a_failing_log_read_is_raised(spark, scratch):
    os.makedirs(f"{scratch}/warehouse/_commits")
    with open(f"{scratch}/warehouse/_commits/part-0.parquet", "w") as broken:
        broken.write("not a table, made up for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        refresh.refresh_warehouse(spark, None, f"{scratch}/warehouse")
    assert refresh.committed_state(spark, f"{scratch}/elsewhere") is None
