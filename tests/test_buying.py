"""The sales forecast: never missing, better than last year's sales, and blind to the months it is tested on."""

import datetime as dt

import pytest

from trailmart import jobs
from trailmart.plans import buying


def forecast(spark, rows, as_of=dt.date(2025, 1, 1)):
    fact = spark.createDataFrame(rows, "product_key long, order_date date, sales_amount long")
    products = spark.createDataFrame([(1, "Bikes"), (2, None), (3, "Ropes")], "product_key long, category string")
    return {(r.category, r.month): tuple(r)[2:] for r in buying.sales_forecast(fact, products, as_of).collect()}


def test_forecast_follows_half_the_trend(spark):
    # Made-up sales of one category over two years, one line a month, and rows that don't count.
    months = [dt.date(2023 + m // 12, m % 12 + 1, 15) for m in range(24)]
    rows = [(1, d, 100 + i) for i, d in enumerate(months)] + [(2, months[0], 7), (1, None, 9), (1, dt.date(2030, 1, 1), 9)]
    got = forecast(spark, rows)
    assert sorted(got) == [("Bikes", dt.date(2024 + m // 12, m % 12 + 1, 1)) for m in range(6, 18)]
    # The line goes on to 118 and 124; the mean months of the year before are 111.5 and 117.5.
    assert got["Bikes", dt.date(2024, 7, 1)] == (118, pytest.approx((118 + 111.5) / 2))
    assert got["Bikes", dt.date(2025, 1, 1)] == (None, pytest.approx((124 + 117.5) / 2))
    changed = forecast(spark, [(p, d, 5 * s if d and d >= dt.date(2024, 7, 1) else s) for p, d, s in rows])
    assert all(changed[key][1] == pytest.approx(got[key][1]) for key in got if key[1] < dt.date(2025, 1, 1))


def test_new_and_shrinking_categories_have_a_forecast(spark):
    # Made-up sales: one category begins in the last month, the other falls to nothing and then has a return.
    rows = [(3, dt.date(2024, 12, 5), 50), (1, dt.date(2024, 1, 5), 900), (1, dt.date(2024, 12, 6), -20)]
    got = forecast(spark, rows)
    assert len(got) == 24 and all(v[1] >= 0 for v in got.values())
    assert got["Ropes", dt.date(2024, 12, 1)] == (50, 0) and got["Ropes", dt.date(2025, 1, 1)] == (None, 50)


def test_backtest_beats_the_sales_of_the_year_before(spark, data_root):
    fact, products = (getattr(jobs, name)(spark, f"{data_root}/sf0.001") for name in ("fact_sales", "dim_products"))
    found = [r for r in buying.sales_forecast(fact, products).collect() if r.total_sales is not None]
    before = {(r.category, r.month): r.sales for r in fact.join(products, "product_key").groupBy(
        "category", buying.F.add_months(buying.F.trunc("order_date", "month"), 12).alias("month")).agg(
        buying.F.sum("sales_amount").alias("sales")).collect()}
    error = sum(abs(r.forecast_sales - r.total_sales) for r in found)
    assert error < 0.9 * sum(abs((before.get((r.category, r.month)) or 0) - r.total_sales) for r in found)
