"""Job entry points: each takes a Spark session and the folder holding the raw feed tables.

The star schema is built once per Spark application, state of the feeds and
parameter set, and stored as Parquet tables under ``spark.checkpoint.dir``,
so every report of a session reads the same stored silver and gold tables
instead of re-running the cleaning and merge plans.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart import settings
from trailmart.operators.incremental import BATCH_DAY, late_rows, with_batch_day
from trailmart.plans import (approx, buying, dashboards, erase, history, landing, landing_refresh, publish, quality, reconcile,
                             refresh, repeat_buyers, reports, restated, star)
from trailmart.plans.bronze import accepted_feed_rows
from trailmart.plans.warehouse import Warehouse, build_warehouse
from trailmart.sources import feeds as feed_defs
from trailmart.session import shared_dir, table_state
from trailmart.sources.feeds import read_feed, read_raw_feeds

AS_OF = settings.DEFAULT_AS_OF
RUN_TS = settings.DEFAULT_RUN_TS

_warehouses: dict[tuple, Warehouse] = {}


def warehouse(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF,
              run_ts: dt.datetime = RUN_TS) -> Warehouse:
    """The warehouse of ``feed_dir``, built on first use in this Spark application and whenever a feed has changed."""
    state = tuple(table_state(spark, f"{feed_dir.rstrip('/')}/{name}.parquet") for name in feed_defs.FEEDS)
    key = (spark.sparkContext.applicationId, os.path.normpath(feed_dir), state, as_of, run_ts)
    if key not in _warehouses:
        _warehouses[key] = build_warehouse(read_raw_feeds(spark, feed_dir), as_of, run_ts)
    return _warehouses[key]


# --- bronze ------------------------------------------------------------------

def _stored(spark: SparkSession, feed_dir: str, feed: feed_defs.Feed, table: str, as_of: dt.date = AS_OF,
            run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """A stored table of one feed, once the feed's new batches are merged; no other feed is read."""
    target = _job_dir(spark, os.path.normpath(feed_dir), feed.name, as_of, run_ts)
    refresh.load_feeds(spark, {feed.name: read_feed(spark, feed_dir, feed)}, target, as_of, run_ts)
    return refresh.read_table(spark, target, table)


def bronze_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.CUSTOMERS, "bronze_customers")


def bronze_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.PRODUCTS, "bronze_products")


def bronze_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.SALES, "bronze_sales")


def bronze_demographics(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.DEMOGRAPHICS, "bronze_demographics")


def bronze_locations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.LOCATIONS, "bronze_locations")


def bronze_categories(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.CATEGORIES, "bronze_categories")


def late_rows_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per feed and arrival day: rows the incremental load skips as not newer than loaded data."""
    frames = []
    for feed in feed_defs.FEEDS.values():
        per_day = late_rows(with_batch_day(read_feed(spark, feed_dir, feed)))
        frames.append(per_day.select(
            F.lit(feed.name).alias("feed"), F.col(BATCH_DAY).alias("arrival_day"), "batch_rows",
            "skipped_rows", "watermark", "oldest_skipped_stamp"))
    return reduce(DataFrame.unionByName, frames)


# --- silver ------------------------------------------------------------------

def silver_customers(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.CUSTOMERS, "silver_customers", as_of=as_of)


def silver_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.PRODUCTS, "silver_products")


def silver_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.SALES, "silver_sales")


def silver_demographics(spark: SparkSession, feed_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.DEMOGRAPHICS, "silver_demographics", run_ts=run_ts)


def silver_locations(spark: SparkSession, feed_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.LOCATIONS, "silver_locations", run_ts=run_ts)


def silver_categories(spark: SparkSession, feed_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.CATEGORIES, "silver_categories", run_ts=run_ts)


# --- history -----------------------------------------------------------------

def history_customers(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.CUSTOMERS, "history_customers", as_of)


def history_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stored(spark, feed_dir, feed_defs.PRODUCTS, "history_products")


def customer_changes(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per customer version: which attributes changed from the previous version."""
    return history.customer_changes(history_customers(spark, feed_dir, as_of))


# --- star schema -------------------------------------------------------------

def dim_customers(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return warehouse(spark, feed_dir, as_of).dim_customers


def dim_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return warehouse(spark, feed_dir).dim_products


def fact_sales(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return warehouse(spark, feed_dir, as_of).fact_sales


def dim_location(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return star.dim_location(warehouse(spark, feed_dir, as_of).dim_customers)


def dim_date(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return star.dim_date(warehouse(spark, feed_dir, as_of).fact_sales)


def fact_orders(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return star.fact_orders(warehouse(spark, feed_dir, as_of).fact_sales)


# --- reports -----------------------------------------------------------------

def customer_insights(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    wh = warehouse(spark, feed_dir, as_of)
    return reports.customer_insights(wh.fact_sales, wh.dim_customers, as_of)


def customer_lifetime_value(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    wh = warehouse(spark, feed_dir, as_of)
    return reports.customer_lifetime_value(wh.fact_sales, wh.dim_customers, as_of)


def discount_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.discount_performance(wh.fact_sales, wh.dim_products)


def fraud_signals(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.fraud_signals(wh.fact_sales, wh.dim_customers)


def inventory_turnover(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.inventory_turnover(wh.fact_sales, wh.dim_products)


def market_allocation(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.market_allocation(wh.fact_sales, wh.dim_products, wh.dim_customers)


def order_fulfillment(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.order_fulfillment(wh.fact_sales, wh.dim_customers)


def delivery_cycle(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.delivery_cycle(wh.fact_sales, wh.dim_products, wh.dim_customers)


def product_cannibalization(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.product_cannibalization(wh.fact_sales, wh.dim_products)


def product_insights(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    wh = warehouse(spark, feed_dir, as_of)
    return reports.product_insights(wh.fact_sales, wh.dim_products, as_of)


def product_price_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.product_price_metrics(wh.fact_sales, wh.dim_products)


def product_profitability(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    wh = warehouse(spark, feed_dir, as_of)
    return reports.product_profitability(wh.fact_sales, wh.dim_products, as_of)


def product_quality(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    wh = warehouse(spark, feed_dir, as_of)
    return reports.product_quality(wh.fact_sales, wh.dim_products, as_of)


def product_sales_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.product_sales_metrics(wh.fact_sales, wh.dim_products)


def customer_product_profitability(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.customer_product_profitability(wh.fact_sales, wh.dim_products, wh.dim_customers)


def regional_price_elasticity(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.regional_price_elasticity(wh.fact_sales, wh.dim_products, wh.dim_customers)


def return_behavior(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.return_behavior(wh.fact_sales, wh.dim_products, wh.dim_customers)


def sales_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.sales_trend(wh.fact_sales, wh.dim_products)


def sku_profitability(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reports.sku_profitability(wh.fact_sales, wh.dim_products)


# --- dashboards --------------------------------------------------------------

def kpi_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return dashboards.kpi_totals(wh.fact_sales, wh.dim_products)


def sales_by_country(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return dashboards.sales_by_country(wh.fact_sales, wh.dim_products, wh.dim_customers)


def subcategory_share(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return dashboards.subcategory_share(wh.fact_sales, wh.dim_products)


def monthly_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dashboards.monthly_sales(warehouse(spark, feed_dir).fact_sales)


def customers_by_age(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return dashboards.customers_by_age(warehouse(spark, feed_dir, as_of).dim_customers, as_of)


def spend_by_marital_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return dashboards.spend_by_marital_status(wh.fact_sales, wh.dim_customers)


def gender_completeness(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dashboards.gender_completeness(warehouse(spark, feed_dir).dim_customers)


def revenue_by_tier(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return dashboards.revenue_by_tier(customer_insights(spark, feed_dir, as_of))


# --- approximate reports -----------------------------------------------------

def monthly_active_customers_approx(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx.monthly_active_customers_approx(warehouse(spark, feed_dir).fact_sales)


def product_reach_approx(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx.product_reach_approx(warehouse(spark, feed_dir).fact_sales)


def lead_time_quantiles_approx(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return approx.lead_time_quantiles_approx(wh.fact_sales, wh.dim_customers)


# --- reconciliation ----------------------------------------------------------

def fact_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reconcile.fact_reconciliation(wh.silver_sales, wh.fact_sales)


def customer_key_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reconcile.customer_key_reconciliation(wh.silver_customers, wh.silver_demographics, wh.silver_locations)


def orphan_sales_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reconcile.orphan_sales_lines(wh.silver_sales, wh.dim_products, wh.dim_customers)


def product_version_overlaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return reconcile.product_version_overlaps(wh.dim_products, wh.silver_sales)


# --- data checks -------------------------------------------------------------

def checked_tables(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """Every table the declared checks look at, by its table name."""
    wh = warehouse(spark, feed_dir, as_of)
    tables = dict(wh.tables())
    tables["customer_insights"] = reports.customer_insights(wh.fact_sales, wh.dim_customers, as_of)
    tables["product_insights"] = reports.product_insights(wh.fact_sales, wh.dim_products, as_of)
    return tables


def check_unique(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.unique_violations(checked_tables(spark, feed_dir))


def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.not_null_counts(checked_tables(spark, feed_dir))


def check_accepted_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.accepted_value_violations(checked_tables(spark, feed_dir))


def check_relationships(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.relationship_violations(checked_tables(spark, feed_dir))


def check_suite(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.check_suite(checked_tables(spark, feed_dir))


# --- landed sales files ------------------------------------------------------

def _landed_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spark.read.parquet(f"{feed_dir.rstrip('/')}/landing_files.parquet")


def landing_header_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per landed sales file: header verdict, body lines and malformed lines."""
    return landing.header_check(_landed_lines(spark, feed_dir))


def landing_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every landed sales line that cannot be loaded, with the reason."""
    return landing.quarantine(_landed_lines(spark, feed_dir))


# --- buying ------------------------------------------------------------------

def cohort_retention(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return buying.cohort_retention(warehouse(spark, feed_dir, as_of).fact_sales)


def product_bundles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return buying.product_bundles(warehouse(spark, feed_dir).silver_sales)


def cost_at_order_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    stored = warehouse(spark, feed_dir)
    return buying.cost_at_order_date(stored.silver_sales, stored.silver_products)


def sales_forecast(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    stored = warehouse(spark, feed_dir, as_of)
    return buying.sales_forecast(stored.fact_sales, stored.dim_products, as_of)


def predict_repeat_buyers(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    stored = warehouse(spark, feed_dir, as_of)
    return repeat_buyers.predict_repeat_buyers(stored.silver_sales, stored.silver_customers, as_of)


def revenue_revisions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return restated.revenue_revisions(accepted_feed_rows(read_feed(spark, feed_dir, feed_defs.SALES)))


# --- scheduled refresh -------------------------------------------------------

def _job_dir(spark: SparkSession, *parameters: object) -> str:
    """A folder for a refresh with these parameters under the application's shared folder."""
    digest = hashlib.sha1(repr(parameters).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/warehouse-{digest}"


def refresh_warehouse(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF,
                      run_ts: dt.datetime = RUN_TS, warehouse_dir: str | None = None) -> DataFrame:
    """Run the scheduled refresh over every new batch of the six feeds; rows per written table.

    ``warehouse_dir`` keeps the tables from one application to the next, so
    that a run loads only what is new; without it they last as long as this one.
    """
    target = warehouse_dir or _job_dir(spark, os.path.normpath(feed_dir), as_of, run_ts)
    return refresh.refresh_warehouse(spark, read_raw_feeds(spark, feed_dir), target, as_of, run_ts)


def publish_reports(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF,
                    warehouse_dir: str | None = None) -> DataFrame:
    """Refresh, then materialize every report, dashboard table and the check results; rows per table."""
    target = warehouse_dir or _job_dir(spark, os.path.normpath(feed_dir), as_of, RUN_TS)
    refresh.refresh_warehouse(spark, read_raw_feeds(spark, feed_dir), target, as_of)
    return publish.publish_reports(spark, target, as_of)


def recover_late_rows(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS,
                      warehouse_dir: str | None = None) -> DataFrame:
    """Refresh, then merge the rows that arrived late and that no newer data has replaced; counts per feed."""
    target = warehouse_dir or _job_dir(spark, "recovered", os.path.normpath(feed_dir), as_of, run_ts)
    feeds = read_raw_feeds(spark, feed_dir)
    refresh.refresh_warehouse(spark, feeds, target, as_of, run_ts)
    return refresh.recover_late_rows(spark, feeds, target, as_of, run_ts)


def erase_inactive_customers(spark: SparkSession, feed_dir: str, as_of: dt.date = AS_OF, months: int = erase.INACTIVE_MONTHS,
                             warehouse_dir: str | None = None, erased_dir: str | None = None) -> DataFrame:
    """Refresh, then write the warehouse without inactive customers to ``erased_dir``, a new folder; counts per table."""
    target = warehouse_dir or _job_dir(spark, os.path.normpath(feed_dir), as_of, RUN_TS)
    refresh.refresh_warehouse(spark, read_raw_feeds(spark, feed_dir), target, as_of)
    return erase.erase_inactive_customers(spark, target, erased_dir or f"{target.rstrip('/')}-erased-{uuid.uuid4().hex[:8]}",
                                          as_of, months)


def refresh_from_landing(spark: SparkSession, landing_dir: str, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS,
                         warehouse_dir: str | None = None) -> DataFrame:
    """Load new CSV files of ``<landing_dir>/<feed>/<yyyy-mm-dd>/`` and refresh the warehouse; rows per table.

    The raw tables and the progress of the file streams lie beside the warehouse folder, in one that ends in ``-raw``.
    """
    target = warehouse_dir or _job_dir(spark, "landed", os.path.normpath(landing_dir), as_of, run_ts)
    return landing_refresh.refresh_from_landing(spark, landing_dir, f"{target.rstrip('/')}-raw", target, as_of, run_ts)
