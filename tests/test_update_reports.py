"""Reports updated from changes equal reports built anew, and leave what did not change alone."""

from collections import Counter
from dataclasses import fields

from pyspark.sql import functions as F

from tests.compare import diff_rows
from trailmart.functions import arrival_day
from trailmart.plans import refresh, update_reports
from trailmart.plans.publish import report_tables
from trailmart.sources.feeds import RawFeeds, read_raw_feeds


def before_last_day(feeds):
    tables = {f.name: getattr(feeds, f.name) for f in fields(feeds)}
    last = max(t.agg(F.max(arrival_day(F.col("file_path")))).first()[0] for t in tables.values())
    return RawFeeds(**{name: t.where(arrival_day(F.col("file_path")) < F.lit(last)) for name, t in tables.items()})


def without_keys(rows):
    columns = [i for i, c in enumerate(rows.columns) if c not in ("product_key", "customer_key")]
    return Counter(tuple(round(r[i], 4) + 0.0 if isinstance(r[i], float) else r[i] for i in columns) for r in rows.collect())


def test_updated_reports_equal_new_ones(spark, data_root, scratch):
    feeds, warehouse, reports = read_raw_feeds(spark, f"{data_root}/sf0.001"), f"{scratch}/warehouse", f"{scratch}/reports"
    refresh.refresh_warehouse(spark, before_last_day(feeds), warehouse)
    first = update_reports.update_reports(spark, warehouse, reports).collect()
    assert len(first) == 27 and all(r.rows == r.added_rows and r.removed_rows == 0 for r in first)
    old = {r.report: without_keys(update_reports.read_report(spark, reports, r.report)) for r in first}

    refresh.refresh_warehouse(spark, feeds, warehouse)
    found = {r.report: tuple(r)[1:] for r in update_reports.update_reports(spark, warehouse, reports).collect()}
    star = [refresh.read_table(spark, warehouse, name) for name in ("fact_sales", "dim_customers", "dim_products")]
    for name, want in report_tables(*star).items():
        got = update_reports.read_report(spark, reports, name)
        assert got.columns == want.columns
        assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]), name
        rows = without_keys(got)
        assert found[name] == (rows.total(), (rows - old[name]).total(), (old[name] - rows).total()), name

    parts = update_reports._last_update(spark, reports).parts
    assert len(parts) == 2
    for name in ("customer_insights", "customer_product_profitability"):
        assert 0 < spark.read.parquet(f"{reports}/{parts[1]}/{name}").count() < found[name][0] / 2
    again = update_reports.update_reports(spark, warehouse, reports).collect()
    assert {tuple(r) for r in again} == {(name, rows, 0, 0) for name, (rows, *_) in found.items()}
    assert update_reports._last_update(spark, reports).update_no == 2


def test_reports_are_compared_by_checksums_of_their_rows(spark):
    schema = "product_key string, name string, other string, share double"
    new = spark.createDataFrame([("1", "a", None, 0.0), ("2", "a", None, 0.0), ("3", None, "a", 0.5), ("4", "b", "b", None)], schema)
    old = spark.createDataFrame([("9", "a", None, -0.0), ("8", "a", None, 0.00001), ("7", "a", None, 0.0), ("6", "b", "b", None),
                                 ("5", "a", None, 0.5)], schema)
    assert update_reports.changed_rows(new, old) == (1, 2)
    assert {kind for _, kind in update_reports.surplus_rows(new, old).dtypes} == {"bigint"}
