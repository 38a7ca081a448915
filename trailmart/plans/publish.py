"""Publish every report, dashboard table and check result of the last committed refresh for readers."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from trailmart import settings
from trailmart.plans import dashboards, quality, reports
from trailmart.plans.refresh import SILVER_NAMES, committed_state, read_table


def report_tables(fact: DataFrame, customers: DataFrame, products: DataFrame,
                  as_of: dt.date = settings.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The nineteen reports and eight dashboard tables over one star schema."""
    insights = reports.customer_insights(fact, customers, as_of)
    return {
        "customer_insights": insights,
        "customer_lifetime_value": reports.customer_lifetime_value(fact, customers, as_of),
        "discount_performance": reports.discount_performance(fact, products),
        "fraud_signals": reports.fraud_signals(fact, customers),
        "inventory_turnover": reports.inventory_turnover(fact, products),
        "market_allocation": reports.market_allocation(fact, products, customers),
        "order_fulfillment": reports.order_fulfillment(fact, customers),
        "delivery_cycle": reports.delivery_cycle(fact, products, customers),
        "product_cannibalization": reports.product_cannibalization(fact, products),
        "product_insights": reports.product_insights(fact, products, as_of),
        "product_price_metrics": reports.product_price_metrics(fact, products),
        "product_profitability": reports.product_profitability(fact, products, as_of),
        "product_quality": reports.product_quality(fact, products, as_of),
        "product_sales_metrics": reports.product_sales_metrics(fact, products),
        "customer_product_profitability": reports.customer_product_profitability(fact, products, customers),
        "regional_price_elasticity": reports.regional_price_elasticity(fact, products, customers),
        "return_behavior": reports.return_behavior(fact, products, customers),
        "sales_trend": reports.sales_trend(fact, products),
        "sku_profitability": reports.sku_profitability(fact, products),
        "kpi_totals": dashboards.kpi_totals(fact, products),
        "sales_by_country": dashboards.sales_by_country(fact, products, customers),
        "subcategory_share": dashboards.subcategory_share(fact, products),
        "monthly_sales": dashboards.monthly_sales(fact),
        "customers_by_age": dashboards.customers_by_age(customers, as_of),
        "spend_by_marital_status": dashboards.spend_by_marital_status(fact, customers),
        "gender_completeness": dashboards.gender_completeness(customers),
        "revenue_by_tier": dashboards.revenue_by_tier(insights),
    }


def publish_reports(spark: SparkSession, warehouse_dir: str,
                    as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Write every report and the check results of the committed refresh to ``reports/<name>/run=<n>``.

    Returns the rows written per table.

    Reports of one run go to their own folders, so republishing the same run
    overwrites them and readers of earlier runs are undisturbed.
    """
    state = committed_state(spark, warehouse_dir)
    if state is None:
        return spark.createDataFrame([], "report_name string, rows long, location string")
    stored = {name: read_table(spark, warehouse_dir, name)
              for name in [*SILVER_NAMES.values(), "dim_customers", "dim_products", "fact_sales"]}
    tables = report_tables(stored["fact_sales"], stored["dim_customers"], stored["dim_products"], as_of)
    # The declared checks are published beside the reports; a failing check only shows as 'warn'.
    tables["check_suite"] = quality.check_suite(
        {**stored, "customer_insights": tables["customer_insights"],
         "product_insights": tables["product_insights"]})

    def write(item: tuple[str, DataFrame]) -> tuple[str, int, str]:
        name, df = item
        location = f"{warehouse_dir}/reports/{name}/run={state.run_id}"
        df.write.mode("overwrite").parquet(location)
        return name, spark.read.parquet(location).count(), location

    # Reports only read the stored star schema, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        published = list(pool.map(write, tables.items()))
    return spark.createDataFrame(published, "report_name string, rows long, location string")
