"""Published reports that follow a refresh: only groups whose sales, product or customer changed are worked out anew.

Storage layout under ``reports_dir``::

    update=<n>-<id>/products, customers   the dimensions, each row with an id that outlasts new surrogate keys
    update=<n>-<id>/sales                 a checksum of the sales of each product to each customer
    update=<n>-<id>/changed               the products, customers and categories whose sales changed
    update=<n>-<id>/<report>              the new rows of the changed groups, or all rows in a full version
    _updates/                             one row per update: the folders that make up the reports

A reader lays the new groups over the last full version. An update that stops
part way adds no row to ``_updates``; the next one starts from where the last whole one left off.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from trailmart import settings
from trailmart.plans import star
from trailmart.plans.publish import report_tables
from trailmart.plans.refresh import committed_state, read_parts
from trailmart.session import COMPRESSION, discard, materialize, read_if_stored

CUSTOMER, PRODUCT, CATEGORY = ("customer_key",), ("product_key",), ("category",)
SALE = PRODUCT + CUSTOMER
# The columns that divide each report into groups which depend on their own sales only.
# The dashboard tables are totals over all sales of a few rows each, and are always built in full.
GROUPED_BY = {
    "customer_insights": CUSTOMER, "customer_lifetime_value": CUSTOMER, "fraud_signals": CUSTOMER,
    "discount_performance": PRODUCT, "inventory_turnover": PRODUCT, "order_fulfillment": PRODUCT, "product_insights": PRODUCT,
    "product_price_metrics": PRODUCT, "product_quality": PRODUCT, "product_sales_metrics": PRODUCT, "sku_profitability": PRODUCT,
    "customer_product_profitability": SALE, "return_behavior": SALE,
    "delivery_cycle": CATEGORY, "market_allocation": CATEGORY, "product_cannibalization": CATEGORY,
    "product_profitability": CATEGORY, "regional_price_elasticity": CATEGORY, "sales_trend": CATEGORY,
}
# Updates laid over a full version before the next full one.
MAX_UPDATES = 10
LOG_SCHEMA = "update_no long, warehouse_run long, as_of date, parts array<string>, rows map<string, long>"


def _checksum(columns: list[str] | list[Column]) -> Column:
    # The hash skips NULLs, so where they stand is hashed too.
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def _with_lasting_ids(dim: DataFrame, key: str, business_id: str) -> DataFrame:
    """Surrogate keys move when rows come or go; the business id and a number among its rows do not."""
    number = F.row_number().over(Window.partitionBy(business_id).orderBy(key)).cast("string")
    return dim.select("*", F.concat(F.coalesce(F.col(business_id).cast("string"), F.lit("")), F.lit("/"), number).alias("_id"),
                      _checksum([c for c in dim.columns if c != key]).alias("_checksum"))


def _lines(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The fact with lasting ids for keys, the product's category, and a checksum of all that reports read of a line."""
    measures = [c for c in fact.columns if c not in SALE]
    for dim, key, take in ((products, "product_key", ["category"]), (customers, "customer_key", [])):
        found = dim.withColumnsRenamed({"_id": f"_{key}", "_checksum": f"_{key}_checksum"})
        fact = star.lookup(fact, found, key, key, [f"_{key}", f"_{key}_checksum", *take]).drop(key).withColumnRenamed(f"_{key}", key)
    marks = [f"_{key}_checksum" for key in SALE]
    return fact.withColumn("_checksum", _checksum([*measures, *marks])).drop(*marks)


def _of_groups(rows: DataFrame, changed: DataFrame, columns: tuple[str, ...], how: str) -> DataFrame:
    """The rows in changed groups (``left_semi``) or all others (``left_anti``); NULL is a group of its own."""
    groups = changed.select(*[F.col(c).alias(f"_changed_{c}") for c in columns]).distinct()
    return rows.join(groups, reduce(Column.__and__, [rows[c].eqNullSafe(groups[f"_changed_{c}"]) for c in columns]), how)


def _last_update(spark: SparkSession, reports_dir: str) -> Row | None:
    log = read_if_stored(spark, f"{reports_dir}/_updates", LOG_SCHEMA)
    return log and log.orderBy(F.desc("update_no")).first()


def _stored(spark: SparkSession, reports_dir: str, parts: list[str], name: str) -> DataFrame:
    """A report as these parts make it up, with lasting ids for keys."""
    if name not in GROUPED_BY:
        return spark.read.parquet(f"{reports_dir}/{parts[-1]}/{name}")
    rows = spark.read.parquet(f"{reports_dir}/{parts[0]}/{name}")
    for part in parts[1:]:
        changed = spark.read.parquet(f"{reports_dir}/{part}/changed")
        rows = _of_groups(rows, changed, GROUPED_BY[name], "left_anti").unionByName(spark.read.parquet(f"{reports_dir}/{part}/{name}"))
    return rows


def read_report(spark: SparkSession, reports_dir: str, name: str) -> DataFrame:
    """A published report, with the surrogate keys of the warehouse that it was last updated from."""
    last = _last_update(spark, reports_dir)
    if last is None:
        raise ValueError(f"no reports are published in {reports_dir}")
    rows = _stored(spark, reports_dir, last.parts, name)
    columns = rows.columns
    for key, table in (("product_key", "products"), ("customer_key", "customers")):
        if key in columns:
            dim = spark.read.parquet(f"{reports_dir}/{last.parts[-1]}/{table}")
            rows = star.lookup(rows.withColumnRenamed(key, "_id"), dim, "_id", "_id", [key]).drop("_id")
    return rows.select(columns)


def surplus_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """How many more times ``new`` has each row than ``old``; keys don't count, nor doubles beyond 4 places.

    Rows are told apart by two checksums, together 128 bits, so that only these are shuffled and not whole reports.
    """
    compared = [F.round(c, 4).alias(c) if kind == "double" else F.col(c) for c, kind in new.dtypes if c not in SALE]
    signed = new.select(*compared, F.lit(1).alias("_side")).unionByName(old.select(*compared, F.lit(-1).alias("_side")))
    columns = [c for c in signed.columns if c != "_side"]
    return (signed.select(_checksum(columns).alias("_row"), _checksum([F.lit("second"), *map(F.col, columns)]).alias("_row_again"), "_side")
            .groupBy("_row", "_row_again").agg(F.sum("_side").alias("_surplus")))


def changed_rows(new: DataFrame, old: DataFrame) -> tuple[int, int]:
    """How many rows only ``new`` and only ``old`` have, repeats counted, as ``surplus_rows`` compares them."""
    found = surplus_rows(new, old).agg(F.sum(F.greatest("_surplus", F.lit(0))), F.sum(F.greatest(-F.col("_surplus"), F.lit(0)))).first()
    return found[0] or 0, found[1] or 0


def update_reports(spark: SparkSession, warehouse_dir: str, reports_dir: str,
                   as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Bring all reports up to the last committed refresh; rows, added and removed rows per report.

    The first update, one with another ``as_of`` and every ``MAX_UPDATES``-th write full versions.
    Without a new refresh nothing is written.
    """
    state, last = committed_state(spark, warehouse_dir), _last_update(spark, reports_dir)
    if state is None:
        raise ValueError(f"{warehouse_dir} has no committed refresh")
    schema = "report string, rows long, added_rows long, removed_rows long"
    if last and (last.warehouse_run, last.as_of) == (state.run_id, as_of):
        return spark.createDataFrame([(name, rows, 0, 0) for name, rows in last.rows.items()], schema)
    number = last.update_no + 1 if last else 1
    part = f"update={number}-{uuid.uuid4().hex[:8]}"

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", COMPRESSION).parquet(f"{reports_dir}/{part}/{name}")
        return spark.read.parquet(f"{reports_dir}/{part}/{name}")

    fact, products, customers = (read_parts(spark, warehouse_dir, t, state.parts[t]) for t in ("fact_sales", "dim_products", "dim_customers"))
    products = store(_with_lasting_ids(products, "product_key", "product_id"), "products")
    customers = store(_with_lasting_ids(customers, "customer_key", "customer_id"), "customers")
    lines = materialize(_lines(fact, products, customers), "report-lines")
    sales = store(lines.groupBy(*SALE, "category").agg(
        F.sum(F.col("_checksum").cast("decimal(20,0)")).alias("checksum"), F.count("*").alias("lines")), "sales")
    dims = [dim.drop(key, "_checksum").withColumnRenamed("_id", key) for dim, key in ((customers, "customer_key"), (products, "product_key"))]

    changed = None
    if last and last.as_of == as_of and len(last.parts) <= MAX_UPDATES:
        before = spark.read.parquet(f"{reports_dir}/{last.parts[-1]}/sales")
        less = before.withColumns({"checksum": -F.col("checksum"), "lines": -F.col("lines")})
        changed = store(sales.unionByName(less).groupBy(*SALE, "category").agg(F.sum("checksum").alias("checksum"), F.sum("lines").alias("lines"))
                        .where("checksum <> 0 OR lines <> 0").select(*SALE, "category"), "changed")

    def tables(columns: tuple[str, ...] | None) -> dict[str, DataFrame]:
        rows = lines if changed is None or columns is None else _of_groups(lines, changed, columns, "left_semi")
        return {name: rows for name, rows in report_tables(rows.drop("category", "_checksum"), *dims, as_of).items()
                if GROUPED_BY.get(name) == columns}

    def update(item: tuple[str, DataFrame]) -> tuple[str, int, int, int]:
        name, rows = item
        new = store(rows, name)
        if last is None:
            count = new.count()
            return name, count, count, 0
        old = _stored(spark, reports_dir, last.parts, name)
        if changed is not None and name in GROUPED_BY:
            old = _of_groups(old, changed, GROUPED_BY[name], "left_semi")
        added, removed = changed_rows(new, old)
        return name, last.rows[name] + added - removed, added, removed

    todo = {name: rows for columns in (CUSTOMER, PRODUCT, SALE, CATEGORY, None) for name, rows in tables(columns).items()}
    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = list(pool.map(update, todo.items()))
    parts = [part] if changed is None else [*last.parts, part]
    spark.createDataFrame([(number, state.run_id, as_of, parts, {name: rows for name, rows, *_ in counts})], LOG_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{reports_dir}/_updates")
    discard(lines)
    return spark.createDataFrame(counts, schema)
