"""Physical plans stay JVM-side and never pair every row with every row."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from trailmart import jobs
from trailmart.operators.dedup import first_per_key

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
PLANNED = [
    "bronze_sales", "silver_customers", "dim_customers", "fact_sales", "late_rows_report", "history_customers",
    "history_products", "customer_insights", "customer_lifetime_value", "discount_performance", "fraud_signals",
    "inventory_turnover", "market_allocation", "order_fulfillment", "delivery_cycle", "product_cannibalization",
    "product_insights", "product_price_metrics", "product_profitability", "product_quality", "product_sales_metrics",
    "customer_product_profitability", "regional_price_elasticity", "return_behavior", "sales_trend",
    "sku_profitability", "kpi_totals", "sales_by_country", "subcategory_share", "monthly_sales", "customers_by_age",
    "spend_by_marital_status", "gender_completeness", "revenue_by_tier", "monthly_active_customers_approx",
    "product_reach_approx", "lead_time_quantiles_approx", "fact_reconciliation", "customer_key_reconciliation",
    "product_version_overlaps", "orphan_sales_lines", "check_suite", "landing_header_check", "landing_quarantine",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_or_cross_product(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in text]


def test_first_per_key_limits_rows_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    text = plan_text(first_per_key(df, ["k"], [F.col("v").desc()]))
    assert "WindowGroupLimit" in text and "Partial" in text
