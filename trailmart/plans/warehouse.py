"""The warehouse built from the raw feeds in one pass: bronze, silver and the star schema."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trailmart import settings
from trailmart.session import materialize
from trailmart.plans import bronze, silver, star
from trailmart.sources.feeds import RawFeeds


@dataclass(frozen=True)
class Warehouse:
    """Silver tables and the star schema of one refresh."""

    silver_customers: DataFrame
    silver_products: DataFrame
    silver_sales: DataFrame
    silver_demographics: DataFrame
    silver_locations: DataFrame
    silver_categories: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}


def _pin(df: DataFrame, name: str, store: bool) -> DataFrame:
    # A stored table cuts the lineage, so every report reads it instead of
    # re-running the cleaning and merge plans.
    return materialize(df, name) if store else df


def build_warehouse(feeds: RawFeeds, as_of: dt.date = settings.DEFAULT_AS_OF,
                    run_ts: dt.datetime = settings.DEFAULT_RUN_TS, store: bool = True) -> Warehouse:
    """Replay every batch of the six feeds and build silver and the star schema.

    With ``store`` every silver and gold table is written as a Parquet table
    in the session's shared folder, so reports read stored tables only.
    """
    plans = {
        "silver_customers": silver.silver_customers(bronze.accepted_feed_rows(feeds.customers), as_of),
        "silver_products": silver.silver_products(bronze.accepted_feed_rows(feeds.products)),
        "silver_sales": silver.silver_sales(bronze.accepted_feed_rows(feeds.sales)),
        "silver_demographics": silver.silver_demographics(bronze.accepted_feed_rows(feeds.demographics), run_ts),
        "silver_locations": silver.silver_locations(bronze.accepted_feed_rows(feeds.locations), run_ts),
        "silver_categories": silver.silver_categories(bronze.accepted_feed_rows(feeds.categories), run_ts),
    }
    # The six feeds are independent up to silver: their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(plans)) as pool:
        stored = dict(zip(plans, pool.map(lambda item: _pin(item[1], item[0], store), plans.items())))
    s_customers, s_products, s_sales = stored["silver_customers"], stored["silver_products"], stored["silver_sales"]
    s_demo, s_loc, s_cat = stored["silver_demographics"], stored["silver_locations"], stored["silver_categories"]
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers_job = pool.submit(lambda: _pin(star.dim_customers(s_customers, s_demo, s_loc),
                                                 "dim_customers", store))
        products_job = pool.submit(lambda: _pin(star.dim_products(s_products, s_cat), "dim_products", store))
        d_customers, d_products = customers_job.result(), products_job.result()
    fact = _pin(star.fact_sales(s_sales, d_products, d_customers), "fact_sales", store)
    return Warehouse(s_customers, s_products, s_sales, s_demo, s_loc, s_cat, d_customers, d_products, fact)
