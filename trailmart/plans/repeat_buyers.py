"""How likely each customer is to buy again soon, learned from how customers came back before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart import settings
from trailmart.session import materialize

HORIZON_DAYS = 90
FEATURES = ("orders", "recent_orders", "days_since_last", "days_since_first")
# Steps into which a doubling of a feature is divided for the fit.
STEPS = 4


def _habits(days: DataFrame, until: Column, horizon: int) -> DataFrame:
    """Per customer with an order up to ``until``: the logarithms of ``FEATURES``, and whether they bought soon after.

    ``days`` holds the number of orders per customer and day.
    """
    known = F.col("day") <= until
    soon = (F.col("day") > until) & (F.col("day") <= F.date_add(until, horizon))
    recent = known & (F.col("day") > F.date_sub(until, 4 * horizon))
    found = days.groupBy("customer_id").agg(
        F.sum(F.when(known, F.col("orders")).otherwise(0)).alias("orders"),
        F.sum(F.when(recent, F.col("orders")).otherwise(0)).alias("recent_orders"),
        F.datediff(until, F.max(F.when(known, F.col("day")))).alias("days_since_last"),
        F.datediff(until, F.min(F.when(known, F.col("day")))).alias("days_since_first"),
        F.coalesce(F.bool_or(soon), F.lit(False)).alias("bought"))
    return found.where("orders > 0").select("customer_id", *[F.log2(F.col(f) + 1).alias(f) for f in FEATURES], "bought")


def _score(habits: DataFrame) -> Column:
    """The probability of ``bought`` as an expression over ``FEATURES``, fitted to ``habits``.

    Customers are counted by rounded habits, so the fit sees a table whose size
    depends on the range of the features and not on the number of customers, and
    its order, and with it every score, is the same each time.
    """
    steps = [(F.round(F.col(f) * STEPS) / STEPS).alias(f) for f in FEATURES]
    cells = habits.groupBy(*steps, F.col("bought").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    # Half a customer of either kind keeps the fit defined on the smallest tables.
    either = habits.sparkSession.createDataFrame([(*[0.0] * len(FEATURES), label, 0.5) for label in (0.0, 1.0)], cells.schema)
    ordered = cells.unionByName(either).coalesce(1).sortWithinPartitions(*FEATURES, "label")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(ordered)
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(rows)
    z = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray()):
        z = z + F.col(name) * float(weight)
    return 1 / (1 + F.exp(-z))


def predict_repeat_buyers(sales: DataFrame, customers: DataFrame, as_of: dt.date = settings.DEFAULT_AS_OF,
                          horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per customer: the probability of an order in the ``horizon`` days after the last order of all, and a backtest.

    The backtest stands ``horizon`` days earlier and learns only from what was
    known then; ``bought`` tells who did buy afterwards. Customers whose first order is later have no row.
    """
    known = customers.select(F.col("cst_id").alias("customer_id")).distinct()
    # A reseller may place a large share of all orders, so they are counted per day before customers are looked up.
    days = materialize(
        sales.where(F.col("sls_ord_num").isNotNull() & (F.col("sls_order_dt") <= F.lit(as_of)))
        .select(F.col("sls_cust_id").alias("customer_id"), "sls_ord_num", F.col("sls_order_dt").alias("day")).distinct()
        .groupBy("customer_id", "day").agg(F.count("*").alias("orders"))
        .join(known, "customer_id", "left_semi"), "order-days")
    last = days.agg(F.max("day")).first()[0] or as_of
    now, then, before = (F.lit(last - dt.timedelta(days=back * horizon)) for back in range(3))
    tested = _habits(days, then, horizon)
    backtest = tested.select("customer_id", _score(_habits(days, before, horizon)).alias("backtest_score"), "bought")
    following = _habits(days, now, horizon).select("customer_id", _score(tested).alias("next_score"))
    return backtest.join(following, "customer_id").select("customer_id", "backtest_score", "bought", "next_score")
