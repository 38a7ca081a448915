"""Report rules on tiny hand-built star schemas: band edges, zero divisors and NULL groups."""

import datetime as dt

import pytest

from trailmart.plans import reports

FACT = ("order_number string, product_key long, customer_key long, customer_id long, order_date date, "
        "shipping_date date, due_date date, sales_amount long, quantity long, price long")
PRODUCTS = ("product_key long, product_id long, product_number string, product_name string, category_id string, "
            "category string, subcategory string, maintenance string, product_cost long, product_line string, "
            "start_date date")
CUSTOMERS = ("customer_key long, customer_id long, customer_number string, first_name string, last_name string, "
             "country string, marital_status string, gender string, birth_date date, create_date date")
D = dt.date


def line(order, product=1, customer=1, day=D(2024, 1, 1), sales=10, qty=1, price=10, ship=None, due=None):
    return (order, product, customer, customer, day, ship, due, sales, qty, price)


def product(key, cost=10, category="Bikes", subcategory="Road", start=D(2020, 1, 1)):
    return (key, key, f"P{key}", f"name{key}", "CY_RB", category, subcategory, "Yes", cost, "Road", start)


def customer(key, birth=D(1990, 1, 1), country="Germany", marital="Single", gender="Female"):
    return (key, key, f"CU{key}", "Ann", "Lee", country, marital, gender, birth, D(2020, 1, 1))


@pytest.fixture()
def frames(spark):
    def build(lines, products=(product(1),), customers=(customer(1),)):
        return (spark.createDataFrame(list(lines), FACT), spark.createDataFrame(list(products), PRODUCTS),
                spark.createDataFrame(list(customers), CUSTOMERS))
    return build


def test_customer_tier_and_age_bracket_edges(frames):
    lines = [line("a", customer=1, day=D(2023, 1, 1), sales=2500), line("b", customer=1, day=D(2024, 1, 1), sales=2500),
             line("c", customer=2, day=D(2023, 1, 1), sales=2500), line("d", customer=2, day=D(2024, 1, 1), sales=2501),
             line("e", customer=3, day=D(2024, 1, 1), sales=10), line("f", customer=3, day=None, sales=99)]
    fact, _, customers = frames(lines, customers=[customer(1), customer(2), customer(3, birth=None)])
    out = {r.customer_key: r for r in reports.customer_insights(fact, customers, D(2025, 8, 1)).collect()}
    assert out[1].customer_tier == "Standard" and out[2].customer_tier == "VIP"
    assert out[3].age is None and out[3].age_bracket == "50+" and out[3].total_revenue == 10
    assert out[1].tenure_months == 12 and out[1].avg_order_value == 2500.0


def test_recency_segments(frames):
    as_of = D(2025, 8, 1)
    days = {1: 30, 2: 31, 3: 90, 4: 91}
    lines = [line(f"o{k}", customer=k, day=as_of - dt.timedelta(days=n)) for k, n in days.items()]
    lines.append(line("o5", customer=5, day=None))
    fact, _, customers = frames(lines, customers=[customer(k) for k in range(1, 6)])
    out = {r.customer_key: r.customer_segment for r in reports.customer_lifetime_value(fact, customers, as_of).collect()}
    assert out == {1: "Active", 2: "At Risk", 3: "At Risk", 4: "Dormant", 5: "Dormant"}


def test_discount_from_cost_based_list_price(frames):
    fact, products, _ = frames([line("a", price=90, sales=90, qty=1)], products=[product(1, cost=100)])
    r = reports.discount_performance(fact, products).collect()[0]
    assert r.list_price_estimate == pytest.approx(120) and r.discount_amount == pytest.approx(30)
    assert r.discount_pct == pytest.approx(25) and r.gross_profit == -10


def test_fraud_ratio_three_is_not_an_outlier(frames):
    lines = [line(f"o{i}", day=D(2024, 1 + i, 1), sales=s) for i, s in enumerate([10, 10, 10, 10, 160])]
    fact, _, customers = frames(lines)
    last = [r for r in reports.fraud_signals(fact, customers).collect() if r.order_number == "o4"][0]
    assert last.amount_deviation_ratio == 3.0 and last.outlier_flag == 0 and last.risk_level == "Medium Risk"


def test_inventory_turnover_and_days_of_supply(frames):
    lines = [line("a", day=D(2024, 1, 5), qty=10), line("b", day=D(2024, 2, 5), qty=20), line("c", day=D(2024, 3, 5), qty=0)]
    fact, products, _ = frames(lines)
    out = sorted(reports.inventory_turnover(fact, products).collect(), key=lambda r: r.month)
    assert [r.inventory_turnover for r in out] == pytest.approx([1, 4 / 3, 0])
    assert out[0].days_of_supply == pytest.approx(30) and out[1].days_of_supply == pytest.approx(22.5)
    assert out[2].days_of_supply is None


def test_market_allocation_bands(frames):
    lines = [line("a", product=1, sales=60, qty=1), line("b", product=2, sales=35, qty=1), line("c", product=3, sales=34, qty=1)]
    products = [product(1, cost=10, category="A"), product(2, cost=10, category="B"), product(3, cost=10, category="C")]
    fact, products, customers = frames(lines, products=products)
    out = {r.category: r.allocation_priority for r in reports.market_allocation(fact, products, customers).collect()}
    assert out == {"A": "High ROI", "B": "Moderate ROI", "C": "Low ROI"}


def test_on_time_rate_counts_lines_over_orders(frames):
    lines = [line("a", product=None, ship=D(2024, 1, 2), due=D(2024, 1, 3)),
             line("a", product=None, ship=D(2024, 1, 2), due=D(2024, 1, 3))]
    fact, _, customers = frames(lines)
    r = reports.order_fulfillment(fact, customers).collect()[0]
    assert r.on_time_delivery_rate == 200.0 and r.lead_time_variance == 0.0


def test_delivery_cycle_gaps(frames):
    fact, products, customers = frames([line("a", day=D(2024, 1, 1), ship=D(2024, 1, 8), due=D(2024, 1, 13))])
    r = reports.delivery_cycle(fact, products, customers).collect()[0]
    assert (r.avg_order_to_ship_days, r.avg_ship_to_due_days, r.on_time_delivery_rate) == (-7, -5, 100)


def test_cannibalization_drops_rows_without_category(frames):
    lines = [line("a", product=1, sales=30), line("b", product=2, sales=70), line("c", product=3, sales=5)]
    products = [product(1), product(2), product(3, category=None)]
    fact, products, _ = frames(lines, products=products)
    out = {r.product_key: r.product_sales_share_pct for r in reports.product_cannibalization(fact, products).collect()}
    assert out == {1: 30.0, 2: 70.0}


def test_product_performance_segments(frames):
    revenue = {1: 50001, 2: 50000, 3: 10000, 4: 9999}
    fact, products, _ = frames([line(f"o{k}", product=k, sales=v) for k, v in revenue.items()],
                               products=[product(k) for k in revenue])
    out = {r.product_key: r.performance_segment for r in reports.product_insights(fact, products).collect()}
    assert out == {1: "Top Performer", 2: "Mid Tier", 3: "Mid Tier", 4: "Low Tier"}


def test_price_promotion_and_elasticity(frames):
    lines = [line("a", day=D(2024, 1, 1), price=100, qty=10), line("b", day=D(2024, 1, 2), price=90, qty=12),
             line("c", day=D(2024, 1, 3), price=90, qty=15)]
    fact, products, _ = frames(lines)
    out = sorted(reports.product_price_metrics(fact, products).collect(), key=lambda r: r.order_date)
    assert [r.promo_flag for r in out] == [0, 1, 0]
    assert [r.price_elasticity for r in out] == [None, -2.0, None]


def test_category_mean_margin_is_unweighted(frames):
    lines = [line("a", product=1, sales=100, qty=5), line("b", product=2, sales=900, qty=81)]
    fact, products, _ = frames(lines, products=[product(1, cost=10), product(2, cost=10), product(3, category=None)])
    out = reports.product_profitability(fact, products).collect()
    assert {round(r.category_avg_margin, 6) for r in out} == {0.3}


def test_fully_returned_product_is_healthy(frames):
    fact, products, _ = frames([line("a", sales=30, qty=1), line("b", sales=-30, qty=-1)], products=[product(1, cost=10)])
    r = reports.product_quality(fact, products).collect()[0]
    assert (r.return_rate, r.quality_flag, r.adjusted_profit) == (0.0, "Healthy", -30)


def test_stockout_against_moving_average(frames):
    fact, products, _ = frames([line("a", day=D(2024, 1, 1), qty=4), line("b", day=D(2024, 3, 1), qty=0)])
    out = sorted(reports.product_sales_metrics(fact, products).collect(), key=lambda r: r.order_date)
    assert (out[1].rolling_7d_qty, out[1].stockout_flag, out[1].demand_variance_pct) == (2.0, 1, -100.0)


def test_margin_is_null_for_zero_sales(frames):
    fact, products, customers = frames([line("a", sales=30, qty=1), line("b", sales=-30, qty=-1)])
    r = reports.customer_product_profitability(fact, products, customers).collect()[0]
    assert r.gross_margin_pct is None


def test_arc_elasticity(frames):
    fact, products, customers = frames([line("a", day=D(2024, 1, 1), price=10, qty=30),
                                        line("b", day=D(2024, 1, 2), price=30, qty=10)])
    r = reports.regional_price_elasticity(fact, products, customers).collect()[0]
    assert r.price_elasticity == pytest.approx(-1.0)


def test_return_risk_band(frames):
    lines = [line(f"o{i}", sales=-10 if i < 3 else 10, qty=-1 if i < 3 else 1) for i in range(10)]
    fact, products, customers = frames(lines)
    r = reports.return_behavior(fact, products, customers).collect()[0]
    assert (r.return_rate, r.return_risk_level) == (0.3, "Moderate Risk")


def test_sales_trend_moving_average_and_growth(frames):
    lines = [line(f"o{m}", day=D(2023 + (m - 1) // 12, (m - 1) % 12 + 1, 1), sales=100) for m in range(1, 13)]
    lines.append(line("o13", day=D(2024, 1, 1), sales=130))
    fact, products, _ = frames(lines)
    last = max(reports.sales_trend(fact, products).collect(), key=lambda r: r.month)
    assert last.rolling_3mo_sales == pytest.approx(110) and last.yoy_growth_pct == pytest.approx(30)


def test_sku_margin_bands(frames):
    margins = {1: 4, 2: 5, 3: 15, 4: 30}
    lines = [line(f"o{k}", product=k, sales=100, qty=1) for k in margins] + [line("o5", product=5, sales=0, qty=1)]
    products = [product(k, cost=100 - m) for k, m in margins.items()] + [product(5, cost=1)]
    fact, products, _ = frames(lines, products=products)
    out = {r.product_key: r.margin_band for r in reports.sku_profitability(fact, products).collect()}
    assert out == {1: "Unprofitable", 2: "Low Margin", 3: "Low Margin", 4: "Healthy Margin", 5: "High Margin"}
