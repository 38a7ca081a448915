"""The nineteen reports over the star schema.

Shared definitions: ``sales`` sums ``sales_amount``, ``qty`` sums
``quantity``, ``cost`` sums ``quantity * product_cost`` and ``profit`` is
``sales - cost`` (the difference of the sums, so NULLs behave as in SQL).
``orders`` counts distinct non-NULL order numbers. ``a /? b`` is NULL when
``b`` is 0 or NULL. Rounding is half away from zero. Bands are tested in
order and NULL falls into the last band. NULL group keys form their own group.

Where a report groups by a surrogate key the fact is aggregated first and the
dimension joined to the much smaller result; product cost is constant per
product, so ``sum(quantity * cost) = cost * sum(quantity)`` stays exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart import settings
from trailmart.functions import months_between_rounded, safe_divide
from trailmart.operators.skew import attach_per_key

PRODUCT_ATTRS = ["product_name", "category", "subcategory", "product_line", "maintenance",
                 "product_cost", "start_date"]


def _sales() -> Column:
    return F.sum("sales_amount")


def _qty() -> Column:
    return F.sum("quantity")


def _orders() -> Column:
    return F.countDistinct("order_number")


def _is_return() -> Column:
    return (F.col("sales_amount") < 0) | (F.col("quantity") < 0)


def _on_time() -> Column:
    return F.coalesce(F.col("shipping_date") <= F.col("due_date"), F.lit(False))


def _month(col: str = "order_date") -> Column:
    """Month start as a timestamp at 00:00 UTC, whatever the session time zone; NULL stays NULL."""
    return F.timestamp_seconds(F.unix_date(F.trunc(F.col(col), "month")).cast("long") * 86400)


def _with_products(fact: DataFrame, products: DataFrame, attrs: list[str], how: str = "left") -> DataFrame:
    return fact.join(products.select("product_key", *attrs), "product_key", how)


def _with_customers(fact: DataFrame, customers: DataFrame, attrs: list[str], how: str = "left") -> DataFrame:
    return fact.join(customers.select("customer_key", *attrs), "customer_key", how)


def _per_product_totals(fact: DataFrame, group: list[str], extra: list[Column] = ()) -> DataFrame:
    """Sales and quantity per ``group`` (which includes ``product_key``), before the product join."""
    return fact.groupBy(*group).agg(_sales().alias("_sales"), _qty().alias("_qty"), *extra)


def _round(col: Column, places: int) -> Column:
    return F.round(col, places)


# R1 -----------------------------------------------------------------------

def customer_insights(fact: DataFrame, customers: DataFrame,
                      as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Per customer: age bracket, tier, orders, products, revenue, tenure and spend rates."""
    per_customer = (fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
                    .groupBy("customer_key").agg(
                        _orders().alias("total_orders"),
                        F.countDistinct("product_key").alias("unique_products"),
                        _qty().alias("total_items"),
                        _sales().alias("total_revenue"),
                        F.max("order_date").alias("last_purchase"),
                        F.min("order_date").alias("_first_purchase")))
    joined = per_customer.join(
        customers.select("customer_key", "customer_number", "first_name", "last_name", "birth_date"),
        "customer_key", "inner")
    age = F.floor(F.datediff(F.lit(as_of), F.col("birth_date")) / F.lit(365.25)).cast("long")
    tenure = months_between_rounded(F.col("last_purchase"), F.col("_first_purchase"))
    out = (joined
           .withColumn("age", age)
           .withColumn("tenure_months", tenure)
           .withColumn("months_since_last_purchase", months_between_rounded(F.lit(as_of), F.col("last_purchase"))))
    bracket = (F.when(F.col("age") < 20, "Under 20").when(F.col("age") < 30, "20s")
               .when(F.col("age") < 40, "30s").when(F.col("age") < 50, "40s").otherwise("50+"))
    tier = (F.when((F.col("tenure_months") >= 12) & (F.col("total_revenue") > 5000), "VIP")
            .when(F.col("tenure_months") >= 12, "Standard").otherwise("New comer"))
    return out.select(
        "customer_number", "customer_key",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "age", bracket.alias("age_bracket"), tier.alias("customer_tier"),
        "total_orders", "unique_products", "total_items", "total_revenue", "last_purchase",
        "months_since_last_purchase", "tenure_months",
        F.coalesce(_round(safe_divide(F.col("total_revenue"), F.col("total_orders")), 2), F.lit(0.0))
        .alias("avg_order_value"),
        F.coalesce(_round(safe_divide(F.col("total_revenue"), F.col("tenure_months")), 2), F.lit(0.0))
        .alias("avg_monthly_spend"),
    ).orderBy("customer_number", "customer_key")


# R2 -----------------------------------------------------------------------

def customer_lifetime_value(fact: DataFrame, customers: DataFrame,
                            as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Per buying customer: recency, frequency, monetary value, tenure and activity segment."""
    per_customer = fact.groupBy("customer_key").agg(
        _orders().alias("total_orders"), _sales().alias("total_sales"), _qty().alias("total_quantity"),
        F.min("order_date").alias("first_purchase_date"), F.max("order_date").alias("last_purchase_date"))
    joined = _with_customers(per_customer, customers,
                             ["first_name", "last_name", "country", "gender", "marital_status", "create_date"])
    recency = F.datediff(F.lit(as_of), F.col("last_purchase_date"))
    segment = (F.when(F.col("recency_days") <= 30, "Active")
               .when(F.col("recency_days") <= 90, "At Risk").otherwise("Dormant"))
    return (joined.withColumn("recency_days", recency)
            .select("customer_key", "first_name", "last_name", "country", "gender", "marital_status",
                    F.datediff(F.lit(as_of), F.col("create_date")).alias("customer_tenure_days"),
                    "total_orders", "total_sales", "total_quantity", "recency_days",
                    "first_purchase_date", "last_purchase_date", segment.alias("customer_segment")))


# R3 -----------------------------------------------------------------------

def discount_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and month: implied discount against an estimated list price, and margin."""
    totals = _per_product_totals(fact.withColumn("month", _month()), ["product_key", "month"],
                                 [F.avg("price").alias("avg_selling_price")])
    joined = _with_products(totals, products, ["category", "subcategory", "product_line", "product_cost"])
    cost = F.col("product_cost") * F.col("_qty")
    list_price = F.col("avg_cost_price") * F.lit(1.2)
    out = (joined
           .withColumn("total_cost", cost)
           .withColumn("gross_profit", F.col("_sales") - F.col("total_cost"))
           .withColumn("avg_cost_price", F.col("product_cost").cast("double"))
           .withColumn("list_price_estimate", list_price)
           .withColumn("discount_amount", F.col("list_price_estimate") - F.col("avg_selling_price")))
    discount_pct = F.when(F.col("list_price_estimate") == 0, F.lit(0.0)).otherwise(
        F.col("discount_amount") / F.col("list_price_estimate") * 100)
    margin_pct = F.when(F.col("_sales") == 0, F.lit(0.0)).otherwise(
        F.col("gross_profit").cast("double") / F.col("_sales") * 100)
    return out.select(
        "product_key", "category", "subcategory", "product_line", "month",
        F.col("_sales").alias("total_sales"), F.col("_qty").alias("total_qty"), "total_cost",
        "avg_selling_price", "avg_cost_price", "list_price_estimate", "discount_amount",
        discount_pct.alias("discount_pct"), "gross_profit", margin_pct.alias("margin_pct"))


# R4 -----------------------------------------------------------------------

def fraud_signals(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sales line scored against its customer's average line and the account's age."""
    # The reseller holds a large share of all lines, so the per-customer
    # baseline and country are attached with the hot-key-safe join.
    lines = attach_per_key(fact, ["customer_key"], [
        F.avg("sales_amount").alias("avg_sales_per_order"),
        F.avg("quantity").alias("avg_qty_per_order"),
        F.sum("sales_amount").alias("_amount_sum"), F.count("sales_amount").alias("_amount_n"),
        F.sum("quantity").alias("_qty_sum"), F.count("quantity").alias("_qty_n"),
        _orders().alias("total_orders"),
        F.min("order_date").alias("_first_order")], lookup=customers.select("customer_key", "country"))
    # |x - s/n| / (s/n) = |x*n - s| / s: one division of exact integers, so ties round exactly.
    amount_dev = safe_divide(F.abs(F.col("sales_amount") * F.col("_amount_n") - F.col("_amount_sum")),
                             F.col("_amount_sum"))
    qty_dev = safe_divide(F.abs(F.col("quantity") * F.col("_qty_n") - F.col("_qty_sum")), F.col("_qty_sum"))
    scored = (lines
              .withColumn("days_since_first_order", F.datediff("order_date", "_first_order"))
              .withColumn("_amount_dev", amount_dev).withColumn("_qty_dev", qty_dev)
              .withColumn("amount_deviation_ratio", _round(F.col("_amount_dev"), 2))
              .withColumn("qty_deviation_ratio", _round(F.col("_qty_dev"), 2)))
    new_account = F.when((F.col("total_orders") <= 2) & (F.col("days_since_first_order") < 7), 1).otherwise(0)
    outlier = F.when((F.col("_amount_dev") > 3) | (F.col("_qty_dev") > 3), 1).otherwise(0)
    scored = scored.withColumn("new_account_flag", new_account).withColumn("outlier_flag", outlier)
    risk = (F.when((F.col("new_account_flag") == 1) | (F.col("outlier_flag") == 1), "High Risk")
            .when((F.col("amount_deviation_ratio") > 1.5) | (F.col("qty_deviation_ratio") > 1.5), "Medium Risk")
            .otherwise("Low Risk"))
    return scored.select(
        "order_number", "customer_key", "customer_id", "order_date", "country", "sales_amount", "quantity",
        "avg_sales_per_order", "avg_qty_per_order", "total_orders", "days_since_first_order",
        "amount_deviation_ratio", "qty_deviation_ratio",
        F.col("new_account_flag").cast("int").alias("new_account_flag"),
        F.col("outlier_flag").cast("int").alias("outlier_flag"), risk.alias("risk_level"))


# R5 -----------------------------------------------------------------------

def inventory_turnover(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and month: quantity against its three-row moving average."""
    totals = _per_product_totals(fact.withColumn("month", _month()), ["product_key", "month"])
    joined = _with_products(totals, products, ["category", "subcategory", "product_line", "product_cost"])
    w = Window.partitionBy("product_key").orderBy(F.col("month").asc_nulls_first()).rowsBetween(-2, 0)
    out = joined.withColumn("avg_inventory", F.avg("_qty").over(w))
    turnover = F.when(F.col("avg_inventory") == 0, F.lit(0.0)).otherwise(F.col("_qty") / F.col("avg_inventory"))
    supply = safe_divide(F.lit(30.0), safe_divide(F.col("_qty"), F.col("avg_inventory")))
    return out.select(
        "product_key", "category", "subcategory", "product_line", "month",
        F.col("_sales").alias("total_sales"), F.col("_qty").alias("total_qty"),
        F.col("product_cost").cast("double").alias("avg_cost"), "avg_inventory",
        turnover.alias("inventory_turnover"), supply.alias("days_of_supply"))


# R6 -----------------------------------------------------------------------

def market_allocation(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per country and category: sales, cost, profit per unit and an ROI priority band."""
    pairs = _per_product_totals(fact, ["product_key", "customer_key"])
    joined = _with_customers(_with_products(pairs, products, ["category", "product_cost"]), customers, ["country"])
    grouped = joined.groupBy("country", "category").agg(
        F.sum("_sales").alias("total_sales"), F.sum("_qty").alias("total_quantity"),
        F.sum(F.col("_qty") * F.col("product_cost")).alias("total_cost"))
    out = grouped.withColumn("gross_profit", F.col("total_sales") - F.col("total_cost"))
    ppu = F.when(F.col("total_quantity") == 0, F.lit(0.0)).otherwise(
        F.col("gross_profit").cast("double") / F.col("total_quantity"))
    out = out.withColumn("profit_per_unit", ppu)
    band = (F.when(F.col("profit_per_unit") >= 50, "High ROI")
            .when(F.col("profit_per_unit") >= 25, "Moderate ROI").otherwise("Low ROI"))
    return out.select("country", "category", "total_sales", "total_quantity", "total_cost", "gross_profit",
                      "profit_per_unit", band.alias("allocation_priority"))


# R7 -----------------------------------------------------------------------

def order_fulfillment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per country and product: on-time delivery rate and lead-time mean and spread."""
    joined = _with_customers(fact, customers, ["country"], how="inner")
    lead = F.datediff("shipping_date", "order_date")
    grouped = joined.groupBy("country", "product_key").agg(
        _orders().alias("total_orders"),
        F.count(F.when(_on_time(), 1)).alias("on_time_orders"),
        F.avg(lead).alias("avg_lead_time_days"),
        F.stddev_samp(lead).alias("lead_time_variance"),
        _sales().alias("total_sales"), _qty().alias("total_quantity"))
    rate = _round(safe_divide(F.col("on_time_orders") * 100, F.col("total_orders")), 2)
    return grouped.select("country", "product_key", "total_orders", "on_time_orders",
                          rate.alias("on_time_delivery_rate"), "avg_lead_time_days", "lead_time_variance",
                          "total_sales", "total_quantity")


# R8 -----------------------------------------------------------------------

def delivery_cycle(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per country, category, subcategory and month: shipping gaps and on-time rate."""
    joined = _with_customers(_with_products(fact, products, ["category", "subcategory"]), customers, ["country"])
    grouped = joined.withColumn("month", _month()).groupBy("country", "category", "subcategory", "month").agg(
        F.avg(F.datediff("order_date", "shipping_date")).alias("avg_order_to_ship_days"),
        F.avg(F.datediff("shipping_date", "due_date")).alias("avg_ship_to_due_days"),
        (F.count(F.when(_on_time(), 1)).cast("double") * 100 / F.count(F.lit(1))).alias("on_time_delivery_rate"),
        _orders().alias("total_orders"), _sales().alias("total_sales"))
    return grouped.select("country", "category", "subcategory", "avg_order_to_ship_days", "avg_ship_to_due_days",
                          "on_time_delivery_rate", "total_orders", "total_sales", "month")


# R9 -----------------------------------------------------------------------

def product_cannibalization(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and month: its share of its category's monthly sales."""
    totals = _per_product_totals(fact.withColumn("order_month", _month()), ["product_key", "order_month"],
                                 [F.avg("price").alias("avg_price")])
    joined = _with_products(totals, products, ["product_name", "category", "subcategory"], how="inner")
    # Rows with a NULL category or month never meet a category total, so they are dropped.
    per_category = joined.groupBy("category", "order_month").agg(F.sum("_sales").alias("total_category_sales"))
    out = joined.join(per_category, ["category", "order_month"])
    share = _round(safe_divide(F.col("_sales") * 100, F.col("total_category_sales")), 2)
    return out.select("product_key", "product_name", "category", "subcategory", "order_month",
                      F.col("_sales").alias("monthly_sales"), F.col("_qty").alias("monthly_qty"), "avg_price",
                      "total_category_sales", share.alias("product_sales_share_pct"))


# R10 ----------------------------------------------------------------------

def product_insights(fact: DataFrame, products: DataFrame,
                     as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Per product: reach, revenue, recency, tenure and performance tier."""
    per_product = (fact.where(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
                   .groupBy("product_key").agg(
                       _orders().alias("total_orders"),
                       F.countDistinct("customer_key").alias("unique_customers"),
                       _qty().alias("total_units_sold"), _sales().alias("total_revenue"),
                       F.max("order_date").alias("last_sale"), F.min("order_date").alias("_first_sale")))
    joined = _with_products(per_product, products, ["product_name", "category", "subcategory", "product_cost"],
                            how="inner")
    out = (joined
           .withColumn("months_since_last_sale", months_between_rounded(F.lit(as_of), F.col("last_sale")))
           .withColumn("sales_tenure_months", months_between_rounded(F.col("last_sale"), F.col("_first_sale"))))
    segment = (F.when(F.col("total_revenue") > 50000, "Top Performer")
               .when(F.col("total_revenue") >= 10000, "Mid Tier").otherwise("Low Tier"))
    return out.select(
        "product_key", "product_name", "category", "subcategory", F.col("product_cost").alias("unit_cost"),
        "total_orders", "unique_customers", "total_units_sold", "total_revenue", "last_sale",
        "months_since_last_sale", "sales_tenure_months", segment.alias("performance_segment"),
        F.coalesce(_round(safe_divide(F.col("total_revenue"), F.col("total_orders")), 2), F.lit(0.0))
        .alias("avg_revenue_per_order"),
        F.coalesce(_round(safe_divide(F.col("total_revenue"), F.col("sales_tenure_months")), 2), F.lit(0.0))
        .alias("avg_monthly_revenue"),
    ).orderBy("product_key")


# R11 ----------------------------------------------------------------------

def product_price_metrics(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and day: average price, promotion flag and point elasticity against the previous sales day."""
    totals = _per_product_totals(fact, ["product_key", "order_date"], [
        F.avg("price").alias("avg_price"), F.sum("price").alias("_price_sum"), F.count("price").alias("_price_n")])
    joined = _with_products(totals, products,
                            ["product_name", "category", "subcategory", "product_line", "product_cost"], how="inner")
    w = Window.partitionBy("product_key").orderBy(F.col("order_date").asc_nulls_first())
    out = (joined.withColumn("_prev_price", F.lag("avg_price").over(w))
           .withColumn("_prev_qty", F.lag("_qty").over(w))
           .withColumn("_prev_price_sum", F.lag("_price_sum").over(w))
           .withColumn("_prev_price_n", F.lag("_price_n").over(w)))
    promo = F.when(F.col("avg_price") < F.col("_prev_price") * 0.95, 1).otherwise(0)
    # With p = S/C and p' = S'/C': ((q - q')/q') / ((p - p')/p') = (q - q') * S' * C / (q' * (S*C' - S'*C)),
    # a single division of exact integers.
    price_change = F.col("_price_sum") * F.col("_prev_price_n") - F.col("_prev_price_sum") * F.col("_price_n")
    numerator = ((F.col("_qty") - F.col("_prev_qty")).cast("decimal(38,0)") * F.col("_prev_price_sum")
                 * F.col("_price_n"))
    denominator = F.col("_prev_qty").cast("decimal(38,0)") * price_change
    valid = (F.col("_prev_qty") != 0) & (F.col("_prev_price_sum") != 0)
    elasticity = _round(F.when(valid, safe_divide(numerator, denominator)), 2)
    return out.select(
        "order_date", "product_key", "product_name", "category", "subcategory", "product_line",
        F.col("_sales").alias("total_sales"), F.col("_qty").alias("total_quantity"), "avg_price",
        F.col("product_cost").cast("double").alias("avg_cost"),
        promo.cast("int").alias("promo_flag"), elasticity.alias("price_elasticity"))


# R12 ----------------------------------------------------------------------

def product_profitability(fact: DataFrame, products: DataFrame,
                          as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Per product: sales, profit and margin beside its category's totals and mean margin."""
    totals = _per_product_totals(fact, ["product_key"], [F.avg("price").alias("avg_price")])
    joined = _with_products(totals, products,
                            ["product_name", "category", "subcategory", "product_cost", "product_line"])
    out = (joined.withColumn("gross_profit", F.col("_sales") - F.col("product_cost") * F.col("_qty"))
           .withColumn("gross_margin_pct", safe_divide(F.col("gross_profit"), F.col("_sales"))))
    # Products without a category meet no category row.
    per_category = out.groupBy("category").agg(
        F.sum("_sales").alias("category_sales"), F.sum("gross_profit").alias("category_profit"),
        F.avg("gross_margin_pct").alias("category_avg_margin"))
    return out.join(per_category, "category", "left").select(
        "product_key", "product_name", "category", "subcategory", "product_cost", "product_line",
        F.col("_sales").alias("total_sales"), F.col("_qty").alias("total_quantity"), "gross_profit",
        "gross_margin_pct", "avg_price", F.lit(as_of).alias("snapshot_date"),
        "category_sales", "category_profit", "category_avg_margin")


# R13 ----------------------------------------------------------------------

def product_quality(fact: DataFrame, products: DataFrame,
                    as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Per product: returned quantity, refunds, return rate, refund-adjusted profit and a quality flag."""
    totals = _per_product_totals(fact, ["product_key"], [
        F.coalesce(F.sum(F.when(_is_return(), F.abs("quantity")).otherwise(0)), F.lit(0))
        .alias("total_qty_returned"),
        F.coalesce(F.sum(F.when(_is_return(), F.abs("sales_amount")).otherwise(0)), F.lit(0))
        .alias("total_refund_amount"),
        F.sum(F.abs("quantity")).alias("_gross_qty")])
    joined = _with_products(totals, products, ["category", "subcategory", "product_name", "start_date",
                                               "product_cost"])
    out = joined.withColumn("total_cost", F.col("product_cost") * F.col("_qty"))
    rate = F.when(F.col("_qty") == 0, F.lit(0.0)).otherwise(
        _round(safe_divide(F.col("total_qty_returned"), F.col("_gross_qty")), 3))
    out = out.withColumn("return_rate", rate)
    flag = (F.when(F.col("return_rate") > 0.25, "Critical")
            .when(F.col("return_rate") >= 0.1, "Watchlist").otherwise("Healthy"))
    return out.select(
        "product_key", "category", "subcategory", "product_name", "start_date",
        F.col("_qty").alias("total_qty_sold"), "total_qty_returned", F.col("_sales").alias("net_sales"),
        "total_refund_amount", "total_cost", "return_rate",
        F.datediff(F.lit(as_of), F.col("start_date")).alias("product_age_days"),
        (F.col("_sales") - F.col("total_cost") - F.col("total_refund_amount")).alias("adjusted_profit"),
        flag.alias("quality_flag"))


# R14 ----------------------------------------------------------------------

def product_sales_metrics(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and day: demand against its seven-row moving average, stockout flag and variance."""
    totals = _per_product_totals(fact, ["product_key", "order_date"],
                                 [F.avg("price").alias("avg_price"), _orders().alias("orders_count")])
    joined = _with_products(totals, products, ["product_name", "category", "subcategory"])
    w = Window.partitionBy("product_key").orderBy(F.col("order_date").asc_nulls_first()).rowsBetween(-6, 0)
    out = (joined.withColumn("rolling_7d_qty", F.avg("_qty").over(w))
           .withColumn("_window_sum", F.sum("_qty").over(w)).withColumn("_window_n", F.count("_qty").over(w)))
    stockout = F.when((F.col("_qty") == 0) & (F.col("rolling_7d_qty") > 0), 1).otherwise(0)
    # (q - s/n) / (s/n) * 100 = (q*n - s) * 100 / s, one division of exact integers.
    variance = _round(safe_divide((F.col("_qty") * F.col("_window_n") - F.col("_window_sum")) * 100,
                                  F.col("_window_sum")), 2)
    return out.select(
        "product_key", "product_name", "category", "subcategory", "order_date",
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
        F.col("_qty").alias("total_quantity"), F.col("_sales").alias("total_sales"), "avg_price",
        "orders_count", "rolling_7d_qty", stockout.cast("int").alias("stockout_flag"),
        variance.alias("demand_variance_pct"))


# R15 ----------------------------------------------------------------------

def customer_product_profitability(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per product and customer: sales, cost, profit and margin."""
    pairs = _per_product_totals(fact, ["product_key", "customer_key"])
    joined = _with_customers(_with_products(pairs, products, ["category", "subcategory", "product_cost"]),
                             customers, ["country"])
    out = (joined.withColumn("total_cost", F.col("product_cost") * F.col("_qty"))
           .withColumn("gross_profit", F.col("_sales") - F.col("total_cost")))
    return out.select(
        "product_key", "customer_key", "category", "subcategory", "country",
        F.col("_sales").alias("total_sales"), F.col("_qty").alias("total_quantity"), "total_cost",
        "gross_profit", safe_divide(F.col("gross_profit"), F.col("_sales")).alias("gross_margin_pct"))


# R16 ----------------------------------------------------------------------

def regional_price_elasticity(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per country and category: mean arc price elasticity between consecutive sales days."""
    joined = _with_customers(_with_products(fact, products, ["category", "subcategory"]), customers, ["country"])
    daily = joined.groupBy("order_date", "country", "category", "subcategory").agg(
        F.avg("price").alias("_p"), _qty().alias("_n"))
    w = Window.partitionBy("country", "category").orderBy(
        F.col("order_date").asc_nulls_first(), F.col("subcategory").asc_nulls_first())
    lagged = (daily.withColumn("_prev_p", F.lag("_p").over(w)).withColumn("_prev_n", F.lag("_n").over(w))
              .where(F.col("_prev_p").isNotNull() & F.col("_prev_n").isNotNull()))
    arc = safe_divide(safe_divide(F.col("_n") - F.col("_prev_n"), F.col("_n") + F.col("_prev_n")),
                      safe_divide(F.col("_p") - F.col("_prev_p"), F.col("_p") + F.col("_prev_p")))
    return lagged.groupBy("country", "category").agg(F.avg(arc).alias("price_elasticity"))


# R17 ----------------------------------------------------------------------

def return_behavior(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per product and customer: return count, refunds, return rate and risk level."""
    pairs = fact.groupBy("product_key", "customer_key").agg(
        _orders().alias("total_orders"),
        F.count(F.when(_is_return(), 1)).alias("total_returns"),
        _sales().alias("net_sales"),
        F.coalesce(F.sum(F.when(_is_return(), F.abs("sales_amount")).otherwise(0)), F.lit(0))
        .alias("total_refund_amount"),
        _qty().alias("total_quantity"))
    joined = _with_customers(_with_products(pairs, products, ["category", "subcategory"]), customers, ["country"])
    rate = F.when(F.col("total_orders") == 0, F.lit(0.0)).otherwise(
        _round(safe_divide(F.col("total_returns"), F.col("total_orders")), 3))
    out = joined.withColumn("return_rate", rate)
    risk = (F.when(F.col("return_rate") > 0.3, "High Risk")
            .when(F.col("return_rate") >= 0.1, "Moderate Risk").otherwise("Low Risk"))
    return out.select("product_key", "customer_key", "category", "subcategory", "country", "total_orders",
                      "total_returns", "net_sales", "total_refund_amount", "total_quantity", "return_rate",
                      risk.alias("return_risk_level"))


# R18 ----------------------------------------------------------------------

def sales_trend(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and month: sales, three-row moving average and growth against twelve rows back."""
    totals = _per_product_totals(fact.withColumn("month", _month()), ["product_key", "month"])
    joined = _with_products(totals, products, ["category"])
    monthly = joined.groupBy("month", "category").agg(
        F.sum("_sales").alias("total_sales"), F.sum("_qty").alias("total_quantity"))
    ordered = Window.partitionBy("category").orderBy(F.col("month").asc_nulls_first())
    out = (monthly.withColumn("rolling_3mo_sales", F.avg("total_sales").over(ordered.rowsBetween(-2, 0)))
           .withColumn("last_year_sales", F.lag("total_sales", 12).over(ordered)))
    growth = safe_divide(F.col("total_sales") - F.col("last_year_sales"), F.col("last_year_sales")) * 100
    return out.select("month", "category", "total_sales", "total_quantity", "rolling_3mo_sales",
                      "last_year_sales", growth.alias("yoy_growth_pct"))


# R19 ----------------------------------------------------------------------

def sku_profitability(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: sales, cost, profit, margin fraction and margin band."""
    totals = _per_product_totals(fact, ["product_key"])
    joined = _with_products(totals, products,
                            ["product_name", "product_line", "category", "maintenance", "product_cost"])
    out = (joined.withColumn("total_cost", F.col("product_cost") * F.col("_qty"))
           .withColumn("gross_profit", F.col("_sales") - F.col("total_cost"))
           .withColumn("gross_margin_pct", safe_divide(F.col("gross_profit"), F.col("_sales"))))
    band = (F.when(F.col("gross_margin_pct") < 0.05, "Unprofitable")
            .when(F.col("gross_margin_pct") <= 0.15, "Low Margin")
            .when(F.col("gross_margin_pct") <= 0.3, "Healthy Margin").otherwise("High Margin"))
    return out.select("product_key", "product_name", "product_line", "category", "maintenance",
                      F.col("_sales").alias("total_sales"), F.col("_qty").alias("total_quantity"),
                      "total_cost", "gross_profit", "gross_margin_pct", band.alias("margin_band"))
