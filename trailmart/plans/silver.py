"""Silver cleaning: each batch's accepted bronze rows are cleaned, then merged by the cleaned key.

Because each batch's rows replace every silver row with an equal cleaned
key, the final silver table holds, per cleaned key, the cleaned rows of the
latest batch containing it; rows whose cleaned key is NULL are all kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart import settings
from trailmart.functions import decode, parse_yyyymmdd
from trailmart.operators.dedup import first_per_key
from trailmart.operators.incremental import BATCH_DAY, STAMP, keep_latest_batch
from trailmart.operators.ranges import close_date_ranges

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                    "cst_gndr", "cst_create_date", STAMP]
PRODUCT_COLUMNS = ["prd_id", "cat_id", "sls_prd_key", "prd_nm", "prd_cost", "prd_line",
                   "prd_start_dt", "prd_end_dt", STAMP]
SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price", STAMP]
# Landed sales files may carry this column; tables built from them keep it.
SALES_CHANNEL = "sls_channel"
DEMOGRAPHIC_COLUMNS = ["cid", "bdate", "gen", "dwh_create_date", STAMP]
LOCATION_COLUMNS = ["cid", "cntry", "dwh_create_date", STAMP]
CATEGORY_COLUMNS = ["id", "cat", "subcat", "maintenance", "dwh_create_date", STAMP]


# --- customers -------------------------------------------------------------

def customer_preference():
    """Which row of one customer id wins within a batch.

    Latest raw create date (NULL loses), then latest stamp, then the smallest
    raw key, names and codes with NULLs first, so the choice is deterministic.
    """
    return [F.col("cst_create_date").desc_nulls_last(), F.col(STAMP).desc(),
            *[F.col(c).asc_nulls_first() for c in
              ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]]


def clean_customers(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Trim names (not the key), decode marital status and gender, impute missing create dates."""
    return rows.select(
        "cst_id", "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        decode(F.col("cst_marital_status"), settings.MARITAL_STATUS_CODES, settings.UNKNOWN)
        .alias("cst_marital_status"),
        decode(F.col("cst_gndr"), settings.GENDER_CODES, settings.UNKNOWN).alias("cst_gndr"),
        F.coalesce(F.col("cst_create_date"), F.lit(as_of)).alias("cst_create_date"),
        STAMP,
        *([BATCH_DAY] if BATCH_DAY in rows.columns else []),
    )


def customer_rows_per_batch(accepted: DataFrame, as_of: dt.date) -> DataFrame:
    """The one cleaned row each batch contributes per customer id (NULL ids dropped)."""
    chosen = first_per_key(accepted.where(F.col("cst_id").isNotNull()),
                           ["cst_id", BATCH_DAY], customer_preference())
    return clean_customers(chosen, as_of)


def silver_customers(accepted: DataFrame, as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Final silver customers: per id, the preferred row of the latest batch holding it."""
    chosen = first_per_key(accepted.where(F.col("cst_id").isNotNull()), ["cst_id"],
                           [F.col(BATCH_DAY).desc(), *customer_preference()])
    return clean_customers(chosen, as_of).select(*CUSTOMER_COLUMNS)


# --- products --------------------------------------------------------------

def clean_products(rows: DataFrame) -> DataFrame:
    """Split the product key, default a missing cost to 0 and decode the product line.

    Keeps the raw ``prd_key`` (and the batch tag, when present) for the date-range step.
    """
    return rows.select(
        "prd_id",
        F.replace(F.substring("prd_key", 1, 5), F.lit("-"), F.lit("_")).alias("cat_id"),
        F.expr("substring(prd_key, 7)").alias("sls_prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0).cast("long")).alias("prd_cost"),
        decode(F.col("prd_line"), settings.PRODUCT_LINE_CODES, settings.UNKNOWN).alias("prd_line"),
        "prd_start_dt",
        STAMP,
        "prd_key",
        *([BATCH_DAY] if BATCH_DAY in rows.columns else []),
    )


def version_order():
    """Order of the versions sharing one full product key."""
    return [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]


def silver_products(accepted: DataFrame) -> DataFrame:
    """Final silver products with each version closed the day before the next one starts."""
    merged = keep_latest_batch(clean_products(accepted), ["prd_id"])
    ranged = close_date_ranges(merged, ["prd_key"], version_order(), "prd_start_dt", "prd_end_dt")
    return ranged.select(*PRODUCT_COLUMNS)


def silver_products_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver products rebuilt from the bronze table.

    Cleaning leaves ``prd_id`` unchanged, so bronze and silver keep the same
    rows and silver can be recomputed from bronze in full, which also
    recomputes every date range of a product touched by a new batch.
    """
    ranged = close_date_ranges(clean_products(bronze), ["prd_key"], version_order(),
                               "prd_start_dt", "prd_end_dt")
    return ranged.select(*PRODUCT_COLUMNS)


# --- sales -----------------------------------------------------------------

def clean_sales(rows: DataFrame) -> DataFrame:
    """Trim both keys and parse the three integer-coded dates; measures pass unchanged."""
    return rows.select(
        F.trim("sls_ord_num").alias("sls_ord_num"),
        F.trim("sls_prd_key").alias("sls_prd_key"),
        "sls_cust_id",
        parse_yyyymmdd(F.col("sls_order_dt")).alias("sls_order_dt"),
        parse_yyyymmdd(F.col("sls_ship_dt")).alias("sls_ship_dt"),
        parse_yyyymmdd(F.col("sls_due_dt")).alias("sls_due_dt"),
        "sls_sales", "sls_quantity", "sls_price", STAMP,
        *[c for c in (SALES_CHANNEL, BATCH_DAY) if c in rows.columns],
    )


def silver_sales(accepted: DataFrame) -> DataFrame:
    return keep_latest_batch(clean_sales(accepted), ["sls_ord_num", "sls_prd_key"]).select(*SALES_COLUMNS)


# --- ERP feeds -------------------------------------------------------------

def _stamp(run_ts: dt.datetime):
    return F.lit(run_ts).cast("timestamp").alias("dwh_create_date")


def clean_demographics(rows: DataFrame, run_ts: dt.datetime,
                       max_birth_date: dt.date = settings.MAX_BIRTH_DATE) -> DataFrame:
    """Strip an upper-case ``NAS`` prefix, null future birth dates and decode gender."""
    return rows.select(
        F.when(F.col("cid").startswith("NAS"), F.expr("substring(cid, 4)")).otherwise(F.col("cid")).alias("cid"),
        F.when(F.col("bdate") > F.lit(max_birth_date), F.lit(None).cast("date"))
        .otherwise(F.col("bdate")).alias("bdate"),
        decode(F.col("gen"), settings.GENDER_CODES, settings.UNKNOWN).alias("gen"),
        _stamp(run_ts), STAMP,
        *([BATCH_DAY] if BATCH_DAY in rows.columns else []),
    )


def silver_demographics(accepted: DataFrame, run_ts: dt.datetime = settings.DEFAULT_RUN_TS) -> DataFrame:
    return keep_latest_batch(clean_demographics(accepted, run_ts), ["cid"]).select(*DEMOGRAPHIC_COLUMNS)


def clean_locations(rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Remove every dash from the id and map country spellings; other values stay as delivered."""
    trimmed = F.trim("cntry")
    country = (F.when(F.upper(trimmed).isin(list(settings.UNITED_STATES_SPELLINGS)), "United States")
               .when(trimmed == "DE", "Germany")
               .when(F.col("cntry").isNull() | (trimmed == ""), settings.UNKNOWN)
               .otherwise(F.col("cntry")))
    return rows.select(
        F.replace(F.col("cid"), F.lit("-"), F.lit("")).alias("cid"),
        country.alias("cntry"), _stamp(run_ts), STAMP,
        *([BATCH_DAY] if BATCH_DAY in rows.columns else []),
    )


def silver_locations(accepted: DataFrame, run_ts: dt.datetime = settings.DEFAULT_RUN_TS) -> DataFrame:
    return keep_latest_batch(clean_locations(accepted, run_ts), ["cid"]).select(*LOCATION_COLUMNS)


def clean_categories(rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Trim every text column."""
    return rows.select(
        *[F.trim(c).alias(c) for c in ("id", "cat", "subcat", "maintenance")],
        _stamp(run_ts), STAMP,
        *([BATCH_DAY] if BATCH_DAY in rows.columns else []),
    )


def silver_categories(accepted: DataFrame, run_ts: dt.datetime = settings.DEFAULT_RUN_TS) -> DataFrame:
    return keep_latest_batch(clean_categories(accepted, run_ts), ["id"]).select(*CATEGORY_COLUMNS)
