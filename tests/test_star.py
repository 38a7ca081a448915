"""Dimensions, the sales fact and the data checks on tiny tables, with results worked out by hand."""

import datetime as dt
from trailmart.plans import quality, star

D = dt.date


def customers(spark):
    crm = spark.createDataFrame(
        [(2, "A2", "Bob", "Ray", "Married", "Male", D(2024, 1, 2)), (1, "A1", "Ann", "Lee", "Single", "Unknown", D(2024, 1, 1)),
         (None, "A3", "Cy", None, "Single", "Unknown", D(2024, 1, 3))],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
        "cst_gndr string, cst_create_date date")
    erp = spark.createDataFrame([("A1", D(1990, 5, 1), "Female"), ("A2", D(1980, 5, 1), "Female"), ("a3", None, "Male")],
                                "cid string, bdate date, gen string")
    places = spark.createDataFrame([("A1", "Germany"), ("A2", "Germany"), ("A9", "France")], "cid string, cntry string")
    return star.dim_customers(crm, erp, places)


def products(spark):
    versions = spark.createDataFrame(
        [(11, "BI_RO", "B-1", "Old bike", 5, "Road", D(2020, 1, 1), D(2021, 1, 1)),
         (12, "BI_RO", "B-1", "Bike", 6, "Road", D(2021, 1, 2), None), (13, "XX_YY", "H-1", "Helmet", 2, None, D(2020, 6, 1), None)],
        "prd_id long, cat_id string, sls_prd_key string, prd_nm string, prd_cost long, prd_line string, "
        "prd_start_dt date, prd_end_dt date")
    categories = spark.createDataFrame([("BI_RO", "Bikes", "Road Bikes", "Yes")], "id string, cat string, subcat string, maintenance string")
    return star.dim_products(versions, categories)


def test_customer_dimension_takes_gender_birth_date_and_country_by_exact_number(spark):
    rows = [(r.customer_key, r.customer_id, r.gender, r.birth_date, r.country)
            for r in customers(spark).orderBy("customer_key").collect()]
    assert rows == [(1, None, "Unknown", None, None), (2, 1, "Female", D(1990, 5, 1), "Germany"),
                    (3, 2, "Male", D(1980, 5, 1), "Germany")]


def test_product_dimension_holds_current_versions_by_start_date(spark):
    rows = [(r.product_key, r.product_id, r.product_number, r.category, r.product_cost)
            for r in products(spark).orderBy("product_key").collect()]
    assert rows == [(1, 13, "H-1", None, 2), (2, 12, "B-1", "Bikes", 6)]


def test_fact_and_the_tables_derived_from_it(spark):
    sales = spark.createDataFrame(
        [("S1", "B-1", 1, D(2024, 2, 28), D(2024, 2, 29), D(2024, 3, 2), 10, 1, 10),
         ("S1", "H-1", 1, D(2024, 2, 28), D(2024, 3, 1), None, 4, 2, 2), ("S2", "b-1", 7, None, None, None, 5, 1, 5),
         ("S3", None, None, D(2024, 2, 28), None, None, None, None, None)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
        "sls_sales long, sls_quantity long, sls_price long")
    fact = star.fact_sales(sales, products(spark), customers(spark)).cache()
    keys = {(r.order_number, r.product_key, r.customer_key, r.customer_id, r.sales_amount) for r in fact.collect()}
    # Unknown numbers and customers keep their lines, without keys.
    assert keys == {("S1", 2, 2, 1, 10), ("S1", 1, 2, 1, 4), ("S2", None, None, 7, 5), ("S3", None, None, None, None)}

    orders = {r.order_number: tuple(r)[1:] for r in star.fact_orders(fact).collect()}
    assert orders["S1"] == (2, D(2024, 2, 28), D(2024, 3, 1), D(2024, 3, 2), 2, 3, 14)
    assert orders["S3"] == (None, D(2024, 2, 28), None, None, 1, None, None)

    days = [tuple(r) for r in star.dim_date(fact).orderBy("date").collect()]
    assert days == [(20240228, D(2024, 2, 28), 2024, 1, 2, 28, 3, D(2024, 2, 1)),
                    (20240229, D(2024, 2, 29), 2024, 1, 2, 29, 4, D(2024, 2, 1)),
                    (20240301, D(2024, 3, 1), 2024, 1, 3, 1, 5, D(2024, 3, 1)),
                    (20240302, D(2024, 3, 2), 2024, 1, 3, 2, 6, D(2024, 3, 1))]
    places = star.dim_location(customers(spark)).collect()
    assert [(r.location_key, r.country, r.customers) for r in places] == [(1, "Germany", 2)]


def test_check_suite_warns_of_the_broken_rule_only(spark):
    declared = ([*quality.UNIQUE_CHECKS, *quality.NOT_NULL_CHECKS] + [(t, c) for t, c, _ in quality.ACCEPTED_VALUE_CHECKS])
    columns: dict[str, set[str]] = {}
    for table, column in declared:
        columns.setdefault(table, set()).add(column)
    # One row per table, valid for every rule, but for a product without a start date and a sale of an unknown product.
    value = {"cst_marital_status": "Single", "cst_gndr": "Male", "gen": "Male", "gender": "Male", "prd_start_dt": None}
    tables = {}
    for table, names in columns.items():
        row = {c: value.get(c, "1") for c in sorted(names)} | ({"product_key": "9"} if table == "fact_sales" else {})
        tables[table] = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    suite = quality.check_suite(tables).collect()
    assert len(suite) == 34
    assert sorted((r.checked_table, r.checked_column, r.check, r.failures) for r in suite if r.status == "warn") == [
        ("fact_sales", "product_key", "relationships", 1), ("silver_products", "prd_start_dt", "not_null", 1)]
