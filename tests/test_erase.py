"""Erased customers are gone from every table, stay gone, and leave their sales behind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trailmart.plans import erase, refresh
from trailmart.sources.feeds import read_raw_feeds


def test_who_is_inactive(spark):
    # Made-up customers: the limit is 2023-08-01.
    day = dt.date
    customers = spark.createDataFrame([
        (1, " AW-1", day(2020, 1, 1)), (2, "AW2", day(2020, 1, 1)), (3, "AW3", day(2023, 8, 1)), (4, "nasAW2 ", day(2020, 1, 1)),
        (5, None, day(2020, 1, 1)), (6, "AW6", None)], "cst_id long, cst_key string, cst_create_date date")
    sales = spark.createDataFrame([(1, day(2023, 7, 31)), (1, None), (2, day(2023, 8, 1)), (None, day(2025, 1, 1))],
                                  "sls_cust_id long, sls_order_dt date")
    ids, keys = erase.inactive_customers(customers, sales, day(2025, 8, 1))
    assert sorted(r.cst_id for r in ids.collect()) == [1, 4, 5]
    # Customer 2 still buys, and has the key of customer 4.
    assert [r[0] for r in keys.collect()] == ["AW1"]


def test_erasing_again_or_refreshing_changes_nothing(spark, data_root, scratch):
    feeds, first = read_raw_feeds(spark, f"{data_root}/sf0.001"), f"{scratch}/warehouse"
    refresh.refresh_warehouse(spark, feeds, first)
    before = refresh.read_table(spark, first, "silver_customers").select("cst_id", "cst_key")
    counts = erase.erase_inactive_customers(spark, first, f"{scratch}/erased").collect()
    assert all(r.erased_rows > 0 for r in counts)

    def read(table):
        return refresh.read_table(spark, f"{scratch}/erased", table)

    gone = before.join(read("silver_customers"), "cst_id", "left_anti").select("cst_id", "cst_key")
    assert gone.count() == before.count() - read("silver_customers").count() > 0
    assert read("dim_customers").join(gone, F.col("customer_id") == F.col("cst_id")).count() == 0
    assert read("fact_sales").join(gone, F.col("customer_id") == F.col("cst_id")).count() == 0
    total = F.sum("sls_sales"), F.count("*")
    assert read("silver_sales").agg(*total).first() == refresh.read_table(spark, first, "silver_sales").agg(*total).first()

    state = refresh.committed_state(spark, f"{scratch}/erased")
    refresh.refresh_warehouse(spark, feeds, f"{scratch}/erased")
    assert refresh.committed_state(spark, f"{scratch}/erased") == state
    again = erase.erase_inactive_customers(spark, f"{scratch}/erased", f"{scratch}/again").collect()
    assert {tuple(r) for r in again} == {(r.table_name, 0, r.rows) for r in counts}
    with pytest.raises(ValueError, match="new folder"):
        erase.erase_inactive_customers(spark, first, f"{scratch}/again")
