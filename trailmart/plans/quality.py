"""The warehouse's declared data checks: 9 unique, 19 not-null, 4 accepted-values, 2 relationships.

Checks only report; a failing check never stops a refresh.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.operators.checks import check_accepted_values, check_relationships, check_unique

GENDERS = ("Female", "Male", "Unknown")

UNIQUE_CHECKS = [
    ("silver_customers", "cst_id"), ("silver_products", "prd_id"), ("silver_demographics", "cid"),
    ("silver_locations", "cid"), ("silver_categories", "id"), ("dim_customers", "customer_key"),
    ("dim_products", "product_key"), ("customer_insights", "customer_key"), ("product_insights", "product_key"),
]
NOT_NULL_CHECKS = [
    ("silver_customers", "cst_id"), ("silver_customers", "cst_key"), ("silver_customers", "cst_create_date"),
    ("silver_products", "prd_id"), ("silver_products", "prd_start_dt"),
    ("silver_sales", "sls_ord_num"), ("silver_sales", "sls_cust_id"),
    ("silver_demographics", "cid"), ("silver_locations", "cid"), ("silver_categories", "id"),
    ("dim_customers", "customer_key"), ("dim_customers", "customer_id"),
    ("dim_products", "product_key"), ("dim_products", "product_id"),
    ("fact_sales", "order_number"), ("fact_sales", "product_key"), ("fact_sales", "customer_key"),
    ("customer_insights", "customer_key"), ("product_insights", "product_key"),
]
ACCEPTED_VALUE_CHECKS = [
    ("silver_customers", "cst_marital_status", ("Single", "Married", "Unknown")),
    ("silver_customers", "cst_gndr", GENDERS),
    ("silver_demographics", "gen", GENDERS),
    ("dim_customers", "gender", GENDERS),
]
RELATIONSHIP_CHECKS = [
    ("fact_sales", "product_key", "dim_products", "product_key"),
    ("fact_sales", "customer_key", "dim_customers", "customer_key"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _labelled(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("checked_table"), F.lit(column).alias("checked_column"), "*")


def unique_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated non-NULL values of every declared unique column."""
    return _union([_labelled(check_unique(tables[t], c), t, c) for t, c in UNIQUE_CHECKS])


def not_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of every declared required column, one row per use even when 0."""
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL_CHECKS:
        by_table.setdefault(t, []).append(c)
    frames = []
    for t, cols in by_table.items():
        # One scan per table counts every required column of it.
        counts = tables[t].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("checked_column"), F.col(c).alias("null_rows")) for c in cols])).alias("_c"))
        frames.append(stacked.select(F.lit(t).alias("checked_table"), "_c.checked_column", "_c.null_rows"))
    return _union(frames)


def accepted_value_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct unlisted values of every checked code column."""
    return _union([_labelled(check_accepted_values(tables[t], c, v), t, c) for t, c, v in ACCEPTED_VALUE_CHECKS])


def relationship_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fact keys with no dimension row; NULL keys pass."""
    return _union([
        check_relationships(tables[child], col, tables[parent], key)
        .select(F.lit(col).alias("checked_column"), "key_value", "child_rows")
        for child, col, parent, key in RELATIONSHIP_CHECKS])


def check_suite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared check with its failure count and ``pass`` or ``warn``."""
    unique = (unique_violations(tables).groupBy("checked_table", "checked_column")
              .agg(F.count(F.lit(1)).alias("failures")))
    unique = _with_all(unique, UNIQUE_CHECKS, "unique")
    not_null = not_null_counts(tables).select("checked_table", "checked_column",
                                              F.lit("not_null").alias("check"),
                                              F.col("null_rows").alias("failures"))
    accepted = (accepted_value_violations(tables).groupBy("checked_table", "checked_column")
                .agg(F.count(F.lit(1)).alias("failures")))
    accepted = _with_all(accepted, [(t, c) for t, c, _ in ACCEPTED_VALUE_CHECKS], "accepted_values")
    relations = (relationship_violations(tables).groupBy("checked_column")
                 .agg(F.sum("child_rows").alias("failures"))
                 .select(F.lit("fact_sales").alias("checked_table"), "checked_column", "failures"))
    relations = _with_all(relations, [(c, col) for c, col, _, _ in RELATIONSHIP_CHECKS], "relationships")
    suite = _union([unique, not_null, accepted, relations])
    return suite.select("checked_table", "checked_column", "check", "failures",
                        F.when(F.col("failures") == 0, "pass").otherwise("warn").alias("status"))


def _with_all(found: DataFrame, declared: list[tuple[str, str]], check: str) -> DataFrame:
    """Give every declared check a row, 0 failures when it found nothing."""
    spark = found.sparkSession
    listing = spark.createDataFrame(declared, "checked_table string, checked_column string")
    return (listing.join(found, ["checked_table", "checked_column"], "left")
            .select("checked_table", "checked_column", F.lit(check).alias("check"),
                    F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures")))
