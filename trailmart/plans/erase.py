"""Erasing the personal data of customers who no longer buy, while their sales stay."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart import settings
from trailmart.plans import star
from trailmart.plans.refresh import commit, committed_state, read_parts, write_part
from trailmart.session import discard, materialize, path_exists

INACTIVE_MONTHS = 24
CUSTOMER_TABLES = ("bronze_customers", "silver_customers", "history_customers")
PERSON_TABLES = ("bronze_demographics", "bronze_locations", "silver_demographics", "silver_locations")
SALES_TABLES = ("bronze_sales", "silver_sales")


def person_key(key: Column) -> Column:
    """A customer key as all feeds would write it: no surrounding spaces, dashes or leading NAS."""
    return F.regexp_replace(F.regexp_replace(F.trim(key), "-", ""), "^(?i)NAS", "")


def inactive_customers(customers: DataFrame, sales: DataFrame, as_of: dt.date = settings.DEFAULT_AS_OF,
                       months: int = INACTIVE_MONTHS) -> tuple[DataFrame, DataFrame]:
    """The ids (``cst_id``) and keys (``_person``) to erase.

    A customer is inactive if created, and last seen to order, more than
    ``months`` months before ``as_of``. A key that an active customer has too is not erased.
    """
    limit = F.add_months(F.lit(as_of), -months)
    last = sales.where(F.col("sls_cust_id").isNotNull()).groupBy(F.col("sls_cust_id").alias("cst_id")).agg(
        F.max("sls_order_dt").alias("_last_order"))
    gone = F.coalesce((F.col("cst_create_date") < limit) & (F.coalesce("_last_order", "cst_create_date") < limit), F.lit(False))
    judged = customers.join(last, "cst_id", "left").select("cst_id", person_key(F.col("cst_key")).alias("_person"), gone.alias("_gone"))
    keys = judged.where(F.col("_person").isNotNull()).groupBy("_person").agg(F.every("_gone").alias("_gone"))
    return judged.where("_gone").select("cst_id").distinct(), keys.where("_gone").select("_person")


def without_customers(table: str, rows: DataFrame, ids: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of a warehouse table after the erasure; sales lines only lose their customer id."""
    if table in SALES_TABLES:
        marked = star.lookup(rows, ids.withColumn("_erased", F.lit(True)), "sls_cust_id", "cst_id", ["_erased"])
        return marked.withColumn("sls_cust_id", F.when(F.col("_erased").isNull(), F.col("sls_cust_id"))).select(rows.columns)
    if table in CUSTOMER_TABLES:
        rows = rows.join(ids, "cst_id", "left_anti").select(rows.columns)
    key = "cst_key" if table in CUSTOMER_TABLES else "cid"
    return rows.join(keys, person_key(rows[key]) == keys["_person"], "left_anti")


def erase_inactive_customers(spark: SparkSession, warehouse_dir: str, erased_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                             months: int = INACTIVE_MONTHS) -> DataFrame:
    """Write the warehouse without its inactive customers to a new folder; rows erased and left per table.

    ``erased_dir`` holds one version of each table, none with erased data, and
    how far each feed is loaded, so later refreshes go on from it and bring nobody back. The
    customer dimension and the sales fact are built anew. ``warehouse_dir`` still
    holds everything: its owner removes it once no reader needs it, and the erasure is complete then.
    """
    state = committed_state(spark, warehouse_dir)
    if state is None:
        raise ValueError(f"{warehouse_dir} has no committed refresh")
    if path_exists(spark, erased_dir):
        raise ValueError(f"{erased_dir} exists already; name a new folder")

    def stored(table: str) -> DataFrame:
        return read_parts(spark, warehouse_dir, table, state.parts[table])

    ids, keys = (materialize(found, name) for found, name in zip(
        inactive_customers(stored("silver_customers"), stored("silver_sales"), as_of, months), ("erased-ids", "erased-keys")))
    erased = (*CUSTOMER_TABLES, *PERSON_TABLES, *SALES_TABLES)

    def rewrite(table: str):
        rows = stored(table)
        return table, (write_part(without_customers(table, rows, ids, keys) if table in erased else rows,
                                  erased_dir, table, state.run_id),)

    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = dict(pool.map(rewrite, [t for t in state.parts if t not in ("dim_customers", "fact_sales")]))

    def written(table: str) -> DataFrame:
        return read_parts(spark, erased_dir, table, parts[table])

    for table, build, sources in (
            ("dim_customers", star.dim_customers, ("silver_customers", "silver_demographics", "silver_locations")),
            ("fact_sales", star.fact_sales, ("silver_sales", "dim_products", "dim_customers"))):
        parts[table] = (write_part(build(*map(written, sources)), erased_dir, table, state.run_id),)
    commit(spark, erased_dir, replace(state, parts=parts))
    discard(ids)
    discard(keys)

    def count(table: str) -> tuple[str, int, int]:
        # A sales line stays, so there the lines that name a customer are compared.
        what = F.count("sls_cust_id" if table in SALES_TABLES else F.lit(1))
        return table, stored(table).agg(what).first()[0] - written(table).agg(what).first()[0], parts[table][0].rows

    with ThreadPoolExecutor(max_workers=4) as pool:
        return spark.createDataFrame(list(pool.map(count, erased)), "table_name string, erased_rows long, rows long")
