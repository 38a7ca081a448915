"""Scores of repeat buyers: complete, repeatable, blind to what they are tested on, and useful."""

import datetime as dt

from pyspark.sql import functions as F

from trailmart import jobs
from trailmart.plans.repeat_buyers import predict_repeat_buyers


def test_backtest_is_calibrated_and_blind_to_later_orders(spark, data_root):
    sales, customers = (getattr(jobs, name)(spark, f"{data_root}/sf0.01") for name in ("silver_sales", "silver_customers"))
    rows = {r.customer_id: r for r in predict_repeat_buyers(sales, customers).collect()}
    assert all(0 <= r.backtest_score <= 1 and 0 <= r.next_score <= 1 for r in rows.values())
    assert abs(sum(r.backtest_score - r.bought for r in rows.values())) < 0.1 * len(rows)
    best = sorted(rows.values(), key=lambda r: (-r.backtest_score, r.customer_id))[:len(rows) // 10]
    assert sum(r.bought for r in best) / len(best) > 1.3 * sum(r.bought for r in rows.values()) / len(rows)
    # Later orders go to other customers; the last day stays.
    last = sales.where(F.col("sls_order_dt") <= F.lit(dt.date(2025, 8, 1))).agg(F.max("sls_order_dt")).first()[0]
    later = (F.col("sls_order_dt") > F.lit(last - dt.timedelta(days=90))) & (F.col("sls_order_dt") < F.lit(last))
    changed = predict_repeat_buyers(sales.withColumn("sls_cust_id", F.when(later, 100000).otherwise(F.col("sls_cust_id"))), customers)
    assert {r.customer_id: r.backtest_score for r in changed.collect()} == {k: r.backtest_score for k, r in rows.items()}


def test_few_and_odd_orders(spark):
    # Made-up orders, the last of them on 2025-06-30; 2025-04-01 is 90 days earlier.
    day = dt.date
    sales = spark.createDataFrame([
        (1, "A", day(2025, 4, 1)), (1, "B", day(2025, 6, 30)), (2, "C", day(2025, 4, 2)), (3, None, day(2025, 1, 1)),
        (4, "D", day(2025, 1, 1)), (5, "E", day(2025, 1, 1)), (5, "E", None), (5, "F", day(2025, 9, 1)), (None, "G", day(2025, 1, 1))],
        "sls_cust_id long, sls_ord_num string, sls_order_dt date")
    customers = spark.createDataFrame([(1,), (2,), (3,), (5,), (5,)], "cst_id long")
    found = predict_repeat_buyers(sales, customers)
    assert sorted((r.customer_id, r.bought) for r in found.collect()) == [(1, True), (5, False)]
    assert predict_repeat_buyers(sales.limit(0), customers).count() == 0


def test_orders_are_counted_per_day_once(spark, scratch):
    # Made-up orders of one reseller, several on most days.
    orders = spark.range(2000).selectExpr("1L AS sls_cust_id", "CONCAT('R', id) AS sls_ord_num",
                                          "DATE_ADD(DATE'2024-07-01', CAST(id % 300 AS INT)) AS sls_order_dt")
    orders.write.parquet(f"{scratch}/sales")
    found = predict_repeat_buyers(spark.read.parquet(f"{scratch}/sales"), spark.createDataFrame([(1,)], "cst_id long"))
    assert [(r.customer_id, r.bought) for r in found.collect()] == [(1, True)]
    assert not [file for file in found.inputFiles() if file.startswith(f"file://{scratch}")]
