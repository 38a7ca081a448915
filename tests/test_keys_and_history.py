"""Dense surrogate keys and type-2 history."""

import datetime as dt

from pyspark.sql import functions as F

from trailmart.operators.history import snapshot_merge
from trailmart.operators.keys import dense_keys
from trailmart.operators.incremental import BATCH_DAY
from trailmart.operators.dedup import first_per_key
from trailmart.plans import history

UTC = dt.timezone.utc


def test_dense_keys_are_one_to_n_in_order_under_any_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    base = base.unionByName(base.limit(10))   # repeated rows
    for parts in (1, 7, 29):
        keyed = dense_keys(base.repartition(parts), [F.col("v").asc(), F.col("g").asc()], "k")
        rows = keyed.orderBy("k").collect()
        assert [r.k for r in rows] == list(range(1, len(rows) + 1))
        assert [(r.v, r.g) for r in rows] == sorted((r.v, r.g) for r in rows)


def test_dense_keys_put_nulls_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "s string")
    rows = dense_keys(df, [F.col("s").asc_nulls_first()], "k").orderBy("k").collect()
    assert [r.s for r in rows] == [None, "a", "b"]


def customers(spark, rows):
    return spark.createDataFrame(rows, "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
                                       "cst_marital_status string, cst_gndr string, cst_create_date date, "
                                       "ingestion_timestamp timestamp, " + BATCH_DAY + " date")


def test_customer_history_opens_a_version_per_newer_stamp(spark):
    t1 = dt.datetime(2025, 7, 1, 1, tzinfo=UTC)
    t2 = dt.datetime(2025, 7, 2, 1, tzinfo=UTC)
    rows = customers(spark, [
        (1, "CU1", "a", "b", "S", "F", dt.date(2020, 1, 1), t1, dt.date(2025, 7, 1)),
        (1, "CU1", "a", "b", "S", "F", dt.date(2020, 1, 1), t1, dt.date(2025, 7, 1)),
        (1, "CU1", "a", "c", "M", "F", dt.date(2020, 1, 1), t2, dt.date(2025, 7, 2)),
    ])
    out = history.history_customers(rows).orderBy("valid_from").collect()
    naive = [t1.replace(tzinfo=None), t2.replace(tzinfo=None)]
    assert [(r.valid_from, r.valid_to) for r in out] == [(naive[0], naive[1]), (naive[1], None)]
    assert out[1].cst_lastname == "c" and len({r.version_id for r in out}) == 2


def test_snapshot_runs_equal_the_closed_form_and_are_idempotent(spark):
    stamps = [dt.datetime(2025, 7, d, 1, tzinfo=UTC) for d in (1, 2, 3)]
    rows = []
    for d, stamp in enumerate(stamps, start=1):
        for k in range(1, 6):
            if (k + d) % 2 == 0 or d == 1:
                rows.append((k, f"CU{k}", f"n{d}", "x", "S", "F", dt.date(2020, 1, 1), stamp, dt.date(2025, 7, d)))
    accepted = customers(spark, rows)
    closed = history.history_customers(accepted)
    from trailmart.plans import silver
    hist = None
    for d in (1, 2, 3):
        upto = accepted.where(F.col(BATCH_DAY) <= F.lit(dt.date(2025, 7, d)))
        current = silver.silver_customers(upto)
        hist = snapshot_merge(hist, current, ["cst_id"]).checkpoint()
        again = snapshot_merge(hist, current, ["cst_id"])
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, hist.collect()))
    columns = closed.columns
    assert sorted(map(tuple, hist.select(*columns).collect())) == sorted(map(tuple, closed.collect()))
    open_versions = hist.where("valid_to IS NULL").groupBy("cst_id").count().where("count > 1").count()
    assert open_versions == 0


def test_product_history_captures_end_dates_as_of_each_batch(spark):
    t1 = dt.datetime(2025, 7, 1, 1, tzinfo=UTC)
    t2 = dt.datetime(2025, 7, 2, 1, tzinfo=UTC)
    schema = ("prd_id long, prd_key string, prd_nm string, prd_cost long, prd_line string, prd_start_dt date, "
              "ingestion_timestamp timestamp, " + BATCH_DAY + " date")
    rows = spark.createDataFrame([
        (1, "CY-RB-A00-00001", "v1", 10, "R", dt.date(2020, 1, 1), t1, dt.date(2025, 7, 1)),
        (2, "CY-RB-A00-00001", "v2", 12, "R", dt.date(2021, 1, 1), t2, dt.date(2025, 7, 2)),
    ], schema)
    out = {r.prd_id: r for r in history.history_products(rows).collect()}
    assert out[1].prd_end_dt is None and out[1].valid_to is None   # the sibling arrives later, no new version
    assert out[2].prd_end_dt is None


def test_product_history_equals_a_day_by_day_snapshot_replay(spark, data_root):
    from trailmart.operators.history import snapshot_merge
    from trailmart.plans import bronze, silver
    from trailmart.sources.feeds import PRODUCTS, read_feed

    accepted = bronze.accepted_feed_rows(read_feed(spark, f"{data_root}/sf0.001", PRODUCTS)).checkpoint()
    days = sorted(r[0] for r in accepted.select(BATCH_DAY).distinct().collect())
    hist = None
    for day in days:
        # Silver as it stood right after this day's batch; identical repeats collapse to one version.
        state = silver.silver_products(accepted.where(F.col(BATCH_DAY) <= F.lit(day)))
        state = first_per_key(state.where("prd_id IS NOT NULL"), ["prd_id", "ingestion_timestamp"],
                              [F.col("prd_end_dt").desc_nulls_first()])
        hist = snapshot_merge(hist, state, ["prd_id"]).checkpoint()
    closed = history.history_products(accepted)
    columns = [c for c in closed.columns]
    assert sorted(map(tuple, hist.select(*columns).collect()), key=repr) == \
        sorted(map(tuple, closed.collect()), key=repr)
