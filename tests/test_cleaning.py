"""Silver cleaning rules on hand-built rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from trailmart.operators.incremental import BATCH_DAY
from trailmart.plans import silver

UTC = dt.timezone.utc
RUN = dt.datetime(2025, 8, 1, tzinfo=UTC)
AS_OF = dt.date(2025, 8, 1)


def batch(df, day=1, hour=1):
    return (df.withColumn("ingestion_timestamp", F.lit(dt.datetime(2025, 7, day, hour, tzinfo=UTC)))
            .withColumn(BATCH_DAY, F.lit(dt.date(2025, 7, day))))


def test_customers_keep_latest_create_date_and_decode_codes(spark):
    rows = spark.createDataFrame([
        (1, "CU1", " Ann ", "Lee ", " m ", "f ", dt.date(2020, 1, 1)),
        (1, "CU1", "Ann", "Lee", "S", "F", dt.date(2021, 1, 1)),
        (1, "CU1", "Ann", "Lee", "S", "F", None),
        (2, " CU2 ", " Bo", None, "D", "Female", None),
        (None, "CU3", "x", "y", "S", "M", dt.date(2020, 1, 1)),
    ], "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
       "cst_gndr string, cst_create_date date")
    out = {r.cst_id: r for r in silver.silver_customers(batch(rows), AS_OF).collect()}
    assert set(out) == {1, 2}
    assert out[1].cst_create_date == dt.date(2021, 1, 1) and out[1].cst_marital_status == "Single"
    assert out[2].cst_key == " CU2 " and out[2].cst_firstname == "Bo" and out[2].cst_lastname is None
    assert out[2].cst_marital_status == "Unknown" and out[2].cst_gndr == "Unknown"
    assert out[2].cst_create_date == AS_OF


def test_customer_in_a_later_batch_wins_even_with_an_older_date(spark):
    first = batch(spark.createDataFrame([(1, "CU1", "a", "b", "M", "M", dt.date(2022, 1, 1))],
                                        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
                                        "cst_marital_status string, cst_gndr string, cst_create_date date"), day=1)
    second = batch(first.drop("ingestion_timestamp", BATCH_DAY).withColumn("cst_create_date", F.lit(dt.date(2019, 1, 1))),
                   day=2)
    out = silver.silver_customers(first.unionByName(second), AS_OF).collect()
    assert [r.cst_create_date for r in out] == [dt.date(2019, 1, 1)]


def test_product_versions_close_the_day_before_the_next_start(spark):
    rows = spark.createDataFrame([
        (10, "CY-RB-A00-00001", "bike", None, " r ", dt.date(2020, 1, 1)),
        (11, "CY-RB-A00-00001", "bike", 5, "X", dt.date(2020, 3, 1)),
    ], "prd_id long, prd_key string, prd_nm string, prd_cost long, prd_line string, prd_start_dt date")
    one_batch = silver.silver_products(batch(rows)).orderBy("prd_id").collect()
    two_batches = silver.silver_products(
        batch(rows.where("prd_id = 10"), day=1).unionByName(batch(rows.where("prd_id = 11"), day=2))
    ).orderBy("prd_id").collect()
    for out in (one_batch, two_batches):
        assert [r.prd_end_dt for r in out] == [dt.date(2020, 2, 29), None]
        assert out[0].cat_id == "CY_RB" and out[0].sls_prd_key == "A00-00001"
        assert out[0].prd_cost == 0 and out[0].prd_line == "Road" and out[1].prd_line == "Unknown"


def test_sales_dates_parse_only_valid_eight_digit_days(spark):
    rows = spark.createDataFrame([
        (" SO1 ", "P1 ", 1, 20240229, 0, 2023011, 5, 1, 5),
        ("SO2", "P1", 1, 20230230, None, -2023011, None, -1, None),
    ], "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
       "sls_due_dt int, sls_sales long, sls_quantity long, sls_price long")
    out = {r.sls_ord_num: r for r in silver.silver_sales(batch(rows)).collect()}
    assert out["SO1"].sls_prd_key == "P1" and out["SO1"].sls_order_dt == dt.date(2024, 2, 29)
    assert out["SO1"].sls_ship_dt is None and out["SO1"].sls_due_dt is None
    assert out["SO2"].sls_order_dt is None and out["SO2"].sls_quantity == -1


def test_demographics_strip_prefix_null_future_births_and_decode_gender(spark):
    rows = spark.createDataFrame([
        ("NASCU1", dt.date(2025, 5, 6), "Male"), ("nasCU2", dt.date(2025, 5, 7), " f "), (None, None, None),
    ], "cid string, bdate date, gen string")
    out = {r.cid: r for r in silver.silver_demographics(batch(rows), RUN).collect()}
    assert out["CU1"].bdate == dt.date(2025, 5, 6) and out["CU1"].gen == "Unknown"
    assert out["nasCU2"].bdate is None and out["nasCU2"].gen == "Female"
    assert out[None].gen == "Unknown"


def test_locations_map_country_spellings(spark):
    rows = spark.createDataFrame([
        ("CU-1", " us "), ("CU-2", "DE "), ("CU-3", "de"), ("CU-4", ""), ("CU-5", " France "),
        ("CU--6", "UNITED STATES"), ("CU7", None), ("CU-8", "United Status"),
    ], "cid string, cntry string")
    out = {r.cid: r.cntry for r in silver.silver_locations(batch(rows), RUN).collect()}
    assert out == {"CU1": "United States", "CU2": "Germany", "CU3": "de", "CU4": "Unknown", "CU5": " France ",
                   "CU6": "UNITED STATES", "CU7": "Unknown", "CU8": "United States"}


def test_categories_trim_only_spaces(spark):
    rows = spark.createDataFrame([(" CY_RB ", "Bikes\t", " Road ", None)],
                                 "id string, cat string, subcat string, maintenance string")
    out = silver.silver_categories(batch(rows), RUN).collect()[0]
    assert (out.id, out.cat, out.subcat, out.maintenance) == ("CY_RB", "Bikes\t", "Road", None)
