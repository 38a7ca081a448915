"""Published reports are those of the last committed refresh, each run's in folders of its own."""

from collections import Counter

from trailmart.plans import refresh
from trailmart.plans.publish import publish_reports, report_tables
from trailmart.sources.feeds import read_raw_feeds


def test_published_tables_are_those_of_the_committed_refresh(spark, data_root, scratch):
    assert publish_reports(spark, scratch).count() == 0
    refresh.refresh_warehouse(spark, read_raw_feeds(spark, f"{data_root}/sf0.001"), scratch)
    published = {r.report_name: r for r in publish_reports(spark, scratch).collect()}
    star = [refresh.read_table(spark, scratch, name) for name in ("fact_sales", "dim_customers", "dim_products")]
    want = report_tables(*star)
    assert published.keys() == want.keys() | {"check_suite"}
    assert published["check_suite"].rows == 34
    for name in ("kpi_totals", "sales_by_country", "customers_by_age", "sku_profitability"):
        stored = spark.read.parquet(published[name].location)
        assert published[name].location == f"{scratch}/reports/{name}/run=1"
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, want[name].collect())), name
        assert published[name].rows == stored.count()
