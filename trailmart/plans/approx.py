"""Approximate reports: sketches instead of exact distinct counts and quantiles.

A HyperLogLog sketch per group counts distinct values, exactly while they are
few, and ``percentile_approx`` keeps a quantile summary, so neither shuffles
the values themselves. The settings keep every row well inside a 5% relative
error for counts and 1% rank error for quantiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the sketch's buckets: a standard error below 1%.
SKETCH_BITS = 14
# Quantile summary accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def _distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).cast("double")


def monthly_active_customers_approx(fact: DataFrame) -> DataFrame:
    """Approximate distinct buying customers per order month, with the exact line count."""
    return (fact.withColumn("month", F.trunc("order_date", "month"))
            .groupBy("month").agg(
                _distinct("customer_key").alias("active_customers_est"),
                F.count(F.lit(1)).alias("line_count")))


def product_reach_approx(fact: DataFrame) -> DataFrame:
    """Approximate distinct customers and orders per product, with its exact revenue."""
    return (fact.where(F.col("product_key").isNotNull())
            .groupBy("product_key").agg(
                _distinct("customer_key").alias("customers_est"),
                _distinct("order_number").alias("orders_est"),
                F.sum("sales_amount").alias("revenue")))


def lead_time_quantiles_approx(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of shipping lead time per customer country."""
    lead = F.datediff("shipping_date", "order_date")
    lines = (fact.where(F.col("shipping_date").isNotNull() & F.col("order_date").isNotNull())
             .join(customers.select("customer_key", "country"), "customer_key", "left")
             .withColumn("_lead", lead))
    return lines.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("_lead", 0.5, QUANTILE_ACCURACY).cast("int").alias("median_days"),
        F.percentile_approx("_lead", 0.9, QUANTILE_ACCURACY).cast("int").alias("p90_days"),
        F.min("_lead").cast("int").alias("min_days"),
        F.max("_lead").cast("int").alias("max_days"))
