"""The six raw feeds: declared schemas, merge keys and readers.

Every feed row carries ``ingestion_timestamp`` (when the loader stamped it)
and ``file_path`` (``.../<feed>/<yyyy-mm-dd>/<file>.csv``). The arrival-day
folder in the path groups rows into load batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINEAGE_FIELDS = [
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("file_path", T.StringType()),
]


def _schema(ddl_fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in ddl_fields] + LINEAGE_FIELDS)


CUSTOMER_INFORMATION = _schema([
    ("cst_id", T.LongType()), ("cst_key", T.StringType()), ("cst_firstname", T.StringType()),
    ("cst_lastname", T.StringType()), ("cst_marital_status", T.StringType()),
    ("cst_gndr", T.StringType()), ("cst_create_date", T.DateType()),
])
PRODUCT_INFORMATION = _schema([
    ("prd_id", T.LongType()), ("prd_key", T.StringType()), ("prd_nm", T.StringType()),
    ("prd_cost", T.LongType()), ("prd_line", T.StringType()), ("prd_start_dt", T.DateType()),
])
SALES_DETAILS = _schema([
    ("sls_ord_num", T.StringType()), ("sls_prd_key", T.StringType()), ("sls_cust_id", T.LongType()),
    ("sls_order_dt", T.IntegerType()), ("sls_ship_dt", T.IntegerType()), ("sls_due_dt", T.IntegerType()),
    ("sls_sales", T.LongType()), ("sls_quantity", T.LongType()), ("sls_price", T.LongType()),
])
CUSTOMER_EXTRAS = _schema([("cid", T.StringType()), ("bdate", T.DateType()), ("gen", T.StringType())])
CUSTOMER_LOCATION = _schema([("cid", T.StringType()), ("cntry", T.StringType())])
PRODUCT_CATEGORY = _schema([
    ("id", T.StringType()), ("cat", T.StringType()), ("subcat", T.StringType()),
    ("maintenance", T.StringType()),
])


@dataclass(frozen=True)
class Feed:
    """A raw feed: its table name, declared schema and bronze merge key."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...]

    @property
    def data_columns(self) -> list[str]:
        """Business columns, without the lineage columns."""
        return [f.name for f in self.schema.fields][:-len(LINEAGE_FIELDS)]


CUSTOMERS = Feed("customer_information", CUSTOMER_INFORMATION, ("cst_id",))
PRODUCTS = Feed("product_information", PRODUCT_INFORMATION, ("prd_id",))
SALES = Feed("sales_details", SALES_DETAILS, ("sls_ord_num", "sls_prd_key"))
DEMOGRAPHICS = Feed("customer_extras", CUSTOMER_EXTRAS, ("cid",))
LOCATIONS = Feed("customer_location", CUSTOMER_LOCATION, ("cid",))
CATEGORIES = Feed("product_category", PRODUCT_CATEGORY, ("id",))

FEEDS: dict[str, Feed] = {f.name: f for f in
                          (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)}


def read_feed(spark: SparkSession, feed_dir: str, feed: Feed) -> DataFrame:
    """Read one raw feed table stored as ``<feed_dir>/<name>.parquet``, in its declared column order."""
    df = spark.read.parquet(f"{feed_dir.rstrip('/')}/{feed.name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in feed.schema.fields])


@dataclass(frozen=True)
class RawFeeds:
    """The six raw feed DataFrames of one warehouse."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    demographics: DataFrame
    locations: DataFrame
    categories: DataFrame

    def by_feed(self) -> dict[str, DataFrame]:
        return {
            CUSTOMERS.name: self.customers, PRODUCTS.name: self.products, SALES.name: self.sales,
            DEMOGRAPHICS.name: self.demographics, LOCATIONS.name: self.locations,
            CATEGORIES.name: self.categories,
        }


def read_raw_feeds(spark: SparkSession, feed_dir: str) -> RawFeeds:
    """Read all six raw feeds from a folder of Parquet tables."""
    return RawFeeds(
        customers=read_feed(spark, feed_dir, CUSTOMERS),
        products=read_feed(spark, feed_dir, PRODUCTS),
        sales=read_feed(spark, feed_dir, SALES),
        demographics=read_feed(spark, feed_dir, DEMOGRAPHICS),
        locations=read_feed(spark, feed_dir, LOCATIONS),
        categories=read_feed(spark, feed_dir, CATEGORIES),
    )
