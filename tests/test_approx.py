"""Approximate reports stay within their stated error bounds of the exact answers."""

import bisect

import pytest
from pyspark.sql import functions as F

from trailmart import jobs
from trailmart.plans import approx


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    feed_dir = f"{data_root}/{folder}"
    fact = jobs.fact_sales(spark, feed_dir)
    exact_month = {r.month: (r.n, r.lines) for r in fact.groupBy(F.trunc("order_date", "month").alias("month"))
                   .agg(F.countDistinct("customer_key").alias("n"), F.count(F.lit(1)).alias("lines")).collect()}
    for r in jobs.monthly_active_customers_approx(spark, feed_dir).collect():
        n, lines = exact_month[r.month]
        assert abs(r.active_customers_est - n) <= 0.05 * n and r.line_count == lines
    exact_product = {r.product_key: r for r in fact.where("product_key IS NOT NULL").groupBy("product_key").agg(
        F.countDistinct("customer_key").alias("c"), F.countDistinct("order_number").alias("o"),
        F.sum("sales_amount").alias("revenue")).collect()}
    got = jobs.product_reach_approx(spark, feed_dir).collect()
    assert len(got) == len(exact_product)
    for r in got:
        e = exact_product[r.product_key]
        assert abs(r.customers_est - e.c) <= 0.05 * e.c and abs(r.orders_est - e.o) <= 0.05 * e.o
        assert r.revenue == e.revenue


def test_small_groups_are_counted_within_five_percent(spark):
    # Collisions show in small groups first: 5,000 products with 5 to 30 customers each.
    lines = spark.range(5000).select(F.col("id").alias("product_key"), F.explode(F.sequence(F.lit(1), 5 + F.col("id") % 26))
                                     .alias("n")).select(
        "product_key", F.xxhash64("product_key", "n").alias("customer_key"),
        F.sha1(F.concat_ws("-", "product_key", "n").cast("binary")).alias("order_number"), F.lit(1).alias("sales_amount"))
    for r in approx.product_reach_approx(lines).collect():
        exact = 5 + r.product_key % 26
        assert abs(r.customers_est - exact) <= 0.05 * exact and abs(r.orders_est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lead_time_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    feed_dir = f"{data_root}/{folder}"
    wh = jobs.warehouse(spark, feed_dir)
    leads = (wh.fact_sales.where("shipping_date IS NOT NULL AND order_date IS NOT NULL")
             .join(wh.dim_customers.select("customer_key", "country"), "customer_key", "left")
             .select("country", F.datediff("shipping_date", "order_date").alias("d")).collect())
    by_country = {}
    for r in leads:
        by_country.setdefault(r.country, []).append(r.d)
    for r in jobs.lead_time_quantiles_approx(spark, feed_dir).collect():
        values = sorted(by_country[r.country])
        n = len(values)
        assert r.lines == n and r.min_days == values[0] and r.max_days == values[-1]
        for q, got in ((0.5, r.median_days), (0.9, r.p90_days)):
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            target = q * n
            assert got in values and lo - 0.01 * n - 1 <= target <= hi + 0.01 * n
