"""Star schema: customer and product dimensions, the order-line sales fact, and derived tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart import settings
from trailmart.operators.keys import dense_keys
from trailmart.plans.silver import SALES_CHANNEL

CUSTOMER_DIM_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country",
                        "marital_status", "gender", "birth_date", "create_date"]
PRODUCT_DIM_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                       "subcategory", "maintenance", "product_cost", "product_line", "start_date"]
PRODUCT_KEY_ORDER = ["start_date", "product_number", "product_id", "product_name", "category_id",
                     "category", "subcategory", "maintenance", "product_cost", "product_line"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "customer_id", "order_date",
                "shipping_date", "due_date", "sales_amount", "quantity", "price"]


def _ascending(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers enriched with ERP birth date, gender and country, keyed 1..N.

    Both ERP tables join on ``cst_key = cid`` exactly; several matches give
    several rows. The CRM gender wins unless it is ``Unknown``.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    joined = (customers
              .join(demo, customers["cst_key"] == demo["_demo_cid"], "left")
              .join(loc, customers["cst_key"] == loc["_loc_cid"], "left"))
    gender = (F.when(F.col("cst_gndr") != settings.UNKNOWN, F.col("cst_gndr"))
              .otherwise(F.coalesce(F.col("gen"), F.lit(settings.UNKNOWN))))
    dim = joined.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"), F.col("cst_marital_status").alias("marital_status"),
        gender.alias("gender"), F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )
    return dense_keys(dim, _ascending(CUSTOMER_DIM_COLUMNS), "customer_key")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no end date) with category attributes, keyed 1..N."""
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    current = products.where(F.col("prd_end_dt").isNull())
    joined = current.join(cats, current["cat_id"] == cats["_cat_id"], "left")
    dim = joined.select(
        F.col("prd_id").alias("product_id"), F.col("sls_prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"), F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"), F.col("subcat").alias("subcategory"), "maintenance",
        F.col("prd_cost").alias("product_cost"), F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    return dense_keys(dim, _ascending(PRODUCT_KEY_ORDER), "product_key").select(
        "product_key", *PRODUCT_DIM_COLUMNS)


def lookup(rows: DataFrame, dim: DataFrame, row_key: str, dim_key: str, take: list[str]) -> DataFrame:
    """Left-join ``take`` columns of ``dim`` onto ``rows`` by ``row_key = dim_key``.

    Rows whose key is NULL can never match, so they skip the join and get
    NULLs directly; they would otherwise all hash into one shuffle partition.
    """
    right = dim.select(F.col(dim_key).alias("_lookup_key"), *take)
    keyed = rows.where(F.col(row_key).isNotNull())
    matched = keyed.join(right, keyed[row_key] == right["_lookup_key"], "left").drop("_lookup_key")
    unkeyed = rows.where(F.col(row_key).isNull())
    for c in take:
        unkeyed = unkeyed.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
    return matched.unionByName(unkeyed)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order-line fact with surrogate keys; lines without a product or customer keep NULL keys.

    The sales channel comes last if the sales have one.
    """
    with_product = lookup(sales, products, "sls_prd_key", "product_number", ["product_key"])
    with_customer = lookup(with_product, customers, "sls_cust_id", "customer_id", ["customer_key"])
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *[c for c in (SALES_CHANNEL,) if c in sales.columns],
    )


def dim_location(customers: DataFrame) -> DataFrame:
    """One keyed row per distinct non-NULL customer country, with its customer count."""
    countries = (customers.where(F.col("country").isNotNull())
                 .groupBy("country").agg(F.count(F.lit(1)).alias("customers")))
    return dense_keys(countries, [F.col("country").asc()], "location_key")


def dim_date(fact: DataFrame) -> DataFrame:
    """Every calendar day between the earliest and latest fact date, with its calendar parts."""
    bounds = fact.agg(
        F.least(F.min("order_date"), F.min("shipping_date"), F.min("due_date")).alias("lo"),
        F.greatest(F.max("order_date"), F.max("shipping_date"), F.max("due_date")).alias("hi"),
    )
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("iso_weekday"),
        F.trunc("date", "month").alias("month_start"),
    )


def fact_orders(fact: DataFrame) -> DataFrame:
    """Order-grain fact: one row per order number and customer key."""
    return fact.groupBy("order_number", "customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("shipping_date").alias("last_shipping_date"),
        F.max("due_date").alias("last_due_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("sales_amount").alias("total_sales"),
    )
