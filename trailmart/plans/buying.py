"""Reports on how customers come back, what they buy together, what it cost when ordered, and what comes next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart import settings

BUNDLE_PARTNERS = 10
FORECAST_MONTHS = 6
# Months that a category's trend and its level are fitted to.
TREND_MONTHS = 24
LEVEL_MONTHS = 12


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy again in each later month."""
    months = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_key", F.trunc("order_date", "month").alias("month"))
              .agg(F.sum("sales_amount").alias("revenue")))
    first = months.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.join(first, "customer_key").groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue")))
    # Every customer of a cohort is active in its first month.
    sizes = active.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") * 100 / F.col("cohort_customers")).alias("retention_pct"), "revenue")


def product_bundles(sales: DataFrame, partners: int = BUNDLE_PARTNERS) -> DataFrame:
    """For each product, those most often bought in the same order; returns do not count."""
    is_return = F.coalesce(F.col("sls_sales") < 0, F.lit(False)) | F.coalesce(F.col("sls_quantity") < 0, F.lit(False))
    held = (sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull() & ~is_return)
            .select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product")).distinct())
    orders = held.select(F.countDistinct("order")).scalar()
    sizes = held.groupBy("product").agg(F.count("*").alias("orders"))
    # An order holds few products, so its pairs are few as well.
    pairs = (held.join(held.withColumnRenamed("product", "other"), "order").where("product <> other")
             .groupBy("product", "other").agg(F.count("*").alias("together")))
    best = Window.partitionBy("product").orderBy(F.desc("together"), "other")
    top = (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= partners)
           .join(sizes, "product").join(sizes.toDF("other", "other_orders"), "other"))
    lift = F.col("together") * orders / (F.col("orders") * F.col("other_orders"))
    return top.select(F.col("product").alias("product_number"), "rank", F.col("other").alias("other_product_number"),
                      F.col("together").alias("orders_together"), F.col("orders").alias("product_orders"),
                      lift.cast("double").alias("lift"))


def cost_at_order_date(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Profit per product and month, costed with the product version that was valid on the order date.

    Sales are added up per product and day first; a product has few versions,
    so matching days with versions stays small. Lines without a version count as uncosted.
    """
    days = sales.groupBy("sls_prd_key", "sls_order_dt").agg(
        F.sum("sls_sales").alias("sales"), F.sum("sls_quantity").alias("quantity"), F.count("*").alias("lines"))
    # Structs compare field by field, with nulls first: the latest start, then the largest id and cost.
    known = versions.select("sls_prd_key", F.struct(F.col("prd_start_dt").alias("start"), "prd_id",
                                                    F.col("prd_cost").alias("cost")).alias("version"))
    valid = (days.where(F.col("sls_order_dt").isNotNull()).select("sls_prd_key", "sls_order_dt").join(known, "sls_prd_key")
             .where(F.col("version.start").isNull() | (F.col("version.start") <= F.col("sls_order_dt")))
             .groupBy("sls_prd_key", "sls_order_dt").agg(F.max("version").alias("version")))
    costed = days.join(valid, ["sls_prd_key", "sls_order_dt"], "left")
    grouped = costed.groupBy(F.col("sls_prd_key").alias("product_number"), F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("version.cost")).alias("total_cost"),
        F.sum(F.when(F.col("version").isNull(), F.col("lines")).otherwise(0)).alias("uncosted_lines"))
    return grouped.select("product_number", "month", "total_sales", "total_quantity", "total_cost",
                          (F.col("total_sales") - F.col("total_cost")).alias("gross_profit"), "uncosted_lines")


def sales_forecast(fact: DataFrame, products: DataFrame, as_of: dt.date = settings.DEFAULT_AS_OF,
                   months: int = FORECAST_MONTHS) -> DataFrame:
    """Monthly sales per category for the next ``months`` months, and for the last ones as a backtest.

    Each category gets a damped trend: halfway between its mean month of the last
    year and a line fitted to its last two years. The backtest is fitted without
    the months it forecasts. A month without sales counts as 0 from the
    category's first sale on, and a category without any earlier sale is forecast as 0.
    """
    dated = fact.where(F.col("order_date") <= F.lit(as_of)).join(
        products.select("product_key", "category"), "product_key").where("category IS NOT NULL")
    monthly = dated.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales_amount").alias("sales"))
    last = monthly.select(F.max("month")).scalar()
    # From here on there is a row per category and month: months count from the last one with sales, which is 0.
    monthly = monthly.select("category", F.months_between("month", last).cast("int").alias("month"),
                             F.coalesce("sales", F.lit(0)).alias("sales"))
    started = monthly.groupBy("category").agg(F.min("month").alias("first"))
    past = started.select("category", "first", F.explode(F.array(F.lit(-months), F.lit(0))).alias("origin")).select(
        "*", F.explode(F.sequence(F.lit(1 - TREND_MONTHS), F.lit(0))).alias("back")).select(
        "category", "origin", "back", "first", (F.col("origin") + F.col("back")).alias("month")).where("month >= first")
    seen = past.join(monthly, ["category", "month"], "left").withColumn("sales", F.coalesce("sales", F.lit(0)).cast("double"))
    fitted = seen.groupBy("category", "origin").agg(
        F.avg(F.when(F.col("back") > -LEVEL_MONTHS, F.col("sales"))).alias("level"),
        F.regr_slope("sales", "back").alias("slope"), F.regr_intercept("sales", "back").alias("now"))
    wanted = started.select("category", F.explode(F.sequence(F.lit(1 - months), F.lit(months))).alias("month")).withColumn(
        "origin", F.when(F.col("month") <= 0, -months).otherwise(0))
    found = wanted.join(monthly, ["category", "month"], "left").join(fitted, ["category", "origin"], "left")
    line = F.col("now") + F.col("slope") * (F.col("month") - F.col("origin"))
    forecast = (F.col("level") + F.coalesce(line, "level")) / 2
    return found.select("category", F.add_months(last, F.col("month")).alias("month"),
                        F.when(F.col("month") <= 0, F.coalesce("sales", F.lit(0))).alias("total_sales"),
                        F.greatest(F.coalesce(forecast, F.lit(0.0)), F.lit(0.0)).alias("forecast_sales"))
