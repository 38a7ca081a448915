"""Type-2 history of CRM customers and product versions, versioned on ingestion time.

After each load batch the current silver table is compared with the open
versions: a new key opens a version, a strictly later stamp closes the open
version at that stamp and opens another, anything else changes nothing.

Replaying every batch has a closed form: the silver row of a key only
changes in a batch that holds the key, and every accepted row is stamped
after everything loaded before, so each (key, batch) pair opens exactly one
version and it stays open until the key's next batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart import settings
from trailmart.operators.dedup import first_per_key
from trailmart.operators.history import VALID_FROM, chain_versions
from trailmart.operators.incremental import BATCH_DAY, STAMP
from trailmart.plans import silver

HISTORY_COLUMNS = ["version_id", "valid_from", "valid_to"]


def history_customers(accepted: DataFrame, as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Every version of every customer id, as captured by the silver table when it opened."""
    per_batch = silver.customer_rows_per_batch(accepted, as_of).withColumn(VALID_FROM, F.col(STAMP))
    return chain_versions(per_batch, ["cst_id"], silver.CUSTOMER_COLUMNS)


def product_versions(accepted: DataFrame) -> DataFrame:
    """The silver rows that open a version, with their date range as silver held it right after their batch.

    A version's ``prd_end_dt`` depends on the sibling versions (same full
    ``prd_key``) present in silver right after its batch, so each opening
    batch is evaluated against the silver rows alive at that moment. A row is
    alive from its batch until the next batch holding its ``prd_id``; rows
    with a NULL id are never replaced. The join pairs rows only with the
    opening batches of their own product key, whose number is bounded by the
    load calendar.
    """
    rows = silver.clean_products(accepted)
    batches = rows.where(F.col("prd_id").isNotNull()).select("prd_id", BATCH_DAY).distinct()
    replaced = batches.withColumn(
        "_replaced_on", F.lead(BATCH_DAY).over(Window.partitionBy("prd_id").orderBy(BATCH_DAY)))
    lived = rows.join(replaced, ["prd_id", BATCH_DAY], "left")
    openings = (rows.where(F.col("prd_id").isNotNull())
                .select(F.col("prd_key").alias("_open_key"), F.col(BATCH_DAY).alias("_open_day")).distinct())
    alive = lived.join(
        openings,
        lived["prd_key"].eqNullSafe(openings["_open_key"])
        & (lived[BATCH_DAY] <= openings["_open_day"])
        & (lived["_replaced_on"].isNull() | (lived["_replaced_on"] > openings["_open_day"])),
        "inner")
    snapshot = Window.partitionBy("_open_key", "_open_day").orderBy(*silver.version_order())
    captured = (alive.withColumn("prd_end_dt", F.date_sub(F.lead("prd_start_dt").over(snapshot), 1))
                .where((F.col(BATCH_DAY) == F.col("_open_day")) & F.col("prd_id").isNotNull())
                .select(*silver.PRODUCT_COLUMNS))
    others = [c for c in silver.PRODUCT_COLUMNS if c not in ("prd_id", "prd_end_dt", STAMP)]
    return first_per_key(captured, ["prd_id", STAMP], [F.col("prd_end_dt").desc_nulls_first(),
                                                       *[F.col(c).asc_nulls_first() for c in others]])


def history_products(accepted: DataFrame) -> DataFrame:
    """Every version of every product id, as captured by the silver table when it opened."""
    return chain_versions(product_versions(accepted).withColumn(VALID_FROM, F.col(STAMP)), ["prd_id"],
                          silver.PRODUCT_COLUMNS)


TRACKED_CUSTOMER_COLUMNS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
                            "cst_create_date"]


def customer_changes(history: DataFrame) -> DataFrame:
    """Per customer version after the first: which attributes differ from the previous version.

    ``changed_columns`` lists them comma-separated in column order (empty
    when a newer stamp re-sent the same values), so CRM edits can be audited.
    """
    w = Window.partitionBy("cst_id").orderBy(VALID_FROM)
    flagged = history.select(
        "cst_id", VALID_FROM, F.lag(VALID_FROM).over(w).alias("previous_valid_from"),
        *[(~F.col(c).eqNullSafe(F.lag(c).over(w))).alias(c) for c in TRACKED_CUSTOMER_COLUMNS])
    names = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in TRACKED_CUSTOMER_COLUMNS]))
    return flagged.where(F.col("previous_valid_from").isNotNull()).select(
        "cst_id", "previous_valid_from", VALID_FROM, F.array_join(names, ",").alias("changed_columns"))
