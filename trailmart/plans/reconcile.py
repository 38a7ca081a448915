"""Reconciliations between layers and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fact_reconciliation(silver_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing the fact with cleaned sales: counts, revenue and unmatched keys.

    Equal counts and revenue show that the dimension joins multiplied no line.
    """
    silver = silver_sales.agg(F.count(F.lit(1)).alias("rows"), F.sum("sls_sales").alias("revenue"))
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("sales_amount").alias("fact_revenue"),
        F.count(F.when(F.col("product_key").isNull(), 1)).alias("null_product_key"),
        F.count(F.when(F.col("customer_key").isNull(), 1)).alias("null_customer_key"),
        F.count(F.when(F.col("order_date").isNull(), 1)).alias("null_order_date"),
        F.count(F.when((F.col("sales_amount") < 0) | (F.col("quantity") < 0), 1)).alias("return_lines"),
        F.count(F.when(F.col("shipping_date") > F.col("due_date"), 1)).alias("late_lines"),
    ).select(
        silver.select("rows").scalar().alias("silver_rows"), "fact_rows",
        silver.select("revenue").scalar().alias("silver_revenue"), "fact_revenue",
        "null_product_key", "null_customer_key", "null_order_date", "return_lines", "late_lines")


def customer_key_reconciliation(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer ids missing from at least one of CRM, demographics and locations, after cleaning."""
    ids = (customers.select(F.col("cst_key").alias("customer_number"), F.lit("crm").alias("_src"))
           .unionByName(demographics.select(F.col("cid").alias("customer_number"), F.lit("demo").alias("_src")))
           .unionByName(locations.select(F.col("cid").alias("customer_number"), F.lit("loc").alias("_src")))
           .where(F.col("customer_number").isNotNull()))
    grouped = ids.groupBy("customer_number").agg(
        F.max(F.col("_src") == "crm").alias("in_crm"),
        F.max(F.col("_src") == "demo").alias("in_demographics"),
        F.max(F.col("_src") == "loc").alias("in_location"),
        F.count(F.lit(1)).alias("source_rows"))
    return grouped.where(~(F.col("in_crm") & F.col("in_demographics") & F.col("in_location")))


def product_version_overlaps(products: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """Product numbers with several current versions, and the extra fact rows they cause."""
    dupes = (products.where(F.col("product_number").isNotNull())
             .groupBy("product_number").agg(F.count(F.lit(1)).alias("current_versions"),
                                            F.countDistinct("product_id").alias("product_ids"))
             .where(F.col("current_versions") > 1))
    lines = (silver_sales.where(F.col("sls_prd_key").isNotNull())
             .groupBy(F.col("sls_prd_key").alias("product_number")).agg(F.count(F.lit(1)).alias("sales_lines")))
    joined = dupes.join(lines, "product_number", "left").withColumn(
        "sales_lines", F.coalesce(F.col("sales_lines"), F.lit(0).cast("long")))
    return joined.select("product_number", "current_versions", "product_ids", "sales_lines",
                         (F.col("sales_lines") * (F.col("current_versions") - 1)).alias("extra_fact_rows"))


def orphan_sales_lines(silver_sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned sales lines whose product number or customer id matches no dimension row.

    These lines reach the fact with a NULL key and drop out of every report
    that inner-joins a dimension; data stewards use the list to fix the
    source systems. ``missing`` is ``product``, ``customer`` or ``both``.
    """
    product_numbers = products.select(F.col("product_number").alias("sls_prd_key"),
                                      F.lit(True).alias("_has_product")).distinct()
    customer_ids = customers.select(F.col("customer_id").alias("sls_cust_id"),
                                    F.lit(True).alias("_has_customer")).distinct()
    lines = (silver_sales.join(product_numbers, "sls_prd_key", "left")
             .join(customer_ids, "sls_cust_id", "left"))
    no_product = F.col("_has_product").isNull()
    no_customer = F.col("_has_customer").isNull()
    missing = (F.when(no_product & no_customer, "both").when(no_product, "product")
               .when(no_customer, "customer"))
    return lines.where(no_product | no_customer).select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"), missing.alias("missing"))
