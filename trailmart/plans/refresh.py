"""The scheduled refresh: new feed batches to bronze, silver and the star schema, in order.

Storage layout under ``warehouse_dir``::

    <table>/run=<n>-<id>/   a full version of a table, or the rows that run n changed
    _commits/               one row per table and committed run: the folders that make up the table

A run reads the last committed state, takes the rows stamped after the last
one it loaded for each feed, whatever day's folder they arrived in, and merges
them into bronze, silver and the customer and product histories. A merge writes
only the new and changed rows; readers lay them over the last full version,
which is written anew once the changes have grown to a share of it. The
dimensions and the fact are rebuilt in full. Only after all tables are
written does a run append its rows to ``_commits``. A run stopped part way
leaves no commit, so the next run starts from the same committed state; no batch
is loaded twice. With no new batch a run writes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart import settings
from trailmart.operators.dedup import first_per_key
from trailmart.operators.history import VERSION_ID, snapshot_changes
from trailmart.operators.incremental import (
    BATCH_DAY,
    STAMP,
    accepted_rows,
    keep_latest_batch,
    newer_than_target,
    overlay,
    recoverable_rows,
    skipped_rows,
    with_batch_day,
)
from trailmart.plans import history, silver, star
from trailmart.session import COMPRESSION, discard, materialize, read_if_stored
from trailmart.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    RawFeeds,
)

BRONZE_NAMES = {
    CUSTOMERS.name: "bronze_customers", PRODUCTS.name: "bronze_products", SALES.name: "bronze_sales",
    DEMOGRAPHICS.name: "bronze_demographics", LOCATIONS.name: "bronze_locations",
    CATEGORIES.name: "bronze_categories",
}
SILVER_NAMES = {
    CUSTOMERS.name: "silver_customers", PRODUCTS.name: "silver_products", SALES.name: "silver_sales",
    DEMOGRAPHICS.name: "silver_demographics", LOCATIONS.name: "silver_locations",
    CATEGORIES.name: "silver_categories",
}
HISTORY_NAMES = {CUSTOMERS.name: "history_customers", PRODUCTS.name: "history_products"}
GOLD_NAMES = ["dim_customers", "dim_products", "fact_sales"]
TABLE_ORDER = [*BRONZE_NAMES.values(), *SILVER_NAMES.values(), *GOLD_NAMES]
# The key by which changes replace the rows of each stored table; tables without one are written in full.
SILVER_KEYS = {CUSTOMERS.name: ("cst_id",), SALES.name: SALES.keys, DEMOGRAPHICS.name: ("cid",),
               LOCATIONS.name: ("cid",), CATEGORIES.name: ("id",)}
TABLE_KEYS = ({BRONZE_NAMES[name]: feed.keys for name, feed in FEEDS.items()}
              | {SILVER_NAMES[name]: keys for name, keys in SILVER_KEYS.items()}
              | {name: (VERSION_ID,) for name in HISTORY_NAMES.values()})
# Changed rows, as a share of the last full version, from which on a table is written in full again.
REWRITE_SHARE = 0.25
# Batch day of rows that an earlier run loaded, before any day of a new batch.
LOADED_BEFORE = dt.date(1970, 1, 1)
COMMIT_SCHEMA = ("run_id long, table_name string, parts array<struct<folder: string, rows: long>>, last_batch_day date, "
                 "watermark timestamp, last_load long")


@dataclass(frozen=True)
class Part:
    """A folder with rows of one table, relative to the warehouse folder."""

    folder: str
    rows: int

    @property
    def run_id(self) -> int:
        return int(self.folder.rpartition("run=")[2].partition("-")[0])


@dataclass(frozen=True)
class Committed:
    """The last committed refresh: its run number and, by table, the parts it consists of (a full version,
    then changes), the last loaded batch, and for bronze tables the largest accepted stamp and the last
    load of landed files."""

    run_id: int = 0
    parts: dict[str, tuple[Part, ...]] = field(default_factory=dict)
    last_days: dict[str, dt.date | None] = field(default_factory=dict)
    watermarks: dict[str, dt.datetime | None] = field(default_factory=dict)
    last_loads: dict[str, int | None] = field(default_factory=dict)

    def next_run(self) -> Committed:
        return Committed(self.run_id + 1, dict(self.parts), dict(self.last_days), dict(self.watermarks),
                         dict(self.last_loads))


def committed_state(spark: SparkSession, warehouse_dir: str) -> Committed | None:
    """Read the commit log; None before the first committed run."""
    log = read_if_stored(spark, f"{warehouse_dir}/_commits", COMMIT_SCHEMA)
    if log is None:
        return None
    latest = log.agg(F.max("run_id")).first()[0]
    if latest is None:
        return None
    # The log holds one row per table and run: a few rows per day of refreshes.
    rows = log.where(F.col("run_id") == latest).collect()
    return Committed(int(latest), {r.table_name: tuple(Part(p.folder, p.rows) for p in r.parts) for r in rows},
                     {r.table_name: r.last_batch_day for r in rows}, {r.table_name: r.watermark for r in rows},
                     {r.table_name: r.last_load for r in rows})


def commit(spark: SparkSession, warehouse_dir: str, state: Committed) -> None:
    """Make a state the current one for readers and later runs."""
    rows = [(state.run_id, table, [(p.folder, p.rows) for p in parts], state.last_days.get(table),
             state.watermarks.get(table), state.last_loads.get(table)) for table, parts in state.parts.items()]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{warehouse_dir}/_commits")


def write_part(rows: DataFrame, warehouse_dir: str, table: str, run_id: int) -> Part:
    """Write rows into a folder of their own, which no reader knows before the run commits."""
    folder = f"{table}/run={run_id}-{uuid.uuid4().hex[:8]}"
    rows.write.option("compression", COMPRESSION).parquet(f"{warehouse_dir}/{folder}")
    return Part(folder, rows.sparkSession.read.parquet(f"{warehouse_dir}/{folder}").count())


def read_parts(spark: SparkSession, warehouse_dir: str, table: str, parts: tuple[Part, ...]) -> DataFrame:
    """The rows of a table that consists of these parts."""
    full, *changes = (spark.read.parquet(f"{warehouse_dir}/{p.folder}") for p in parts)
    return overlay(full, changes, TABLE_KEYS[table]) if changes else full


def read_table(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """The committed version of one warehouse table."""
    state = committed_state(spark, warehouse_dir)
    if state is None or table not in state.parts:
        raise ValueError(f"{table} has no committed version in {warehouse_dir}")
    return read_parts(spark, warehouse_dir, table, state.parts[table])


class _Run:
    """One refresh in progress: what was committed before it, and the tables as it leaves them."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spark, self.warehouse_dir = spark, warehouse_dir
        self.before = committed_state(spark, warehouse_dir) or Committed()
        self.after = self.before.next_run()

    def read(self, table: str) -> DataFrame | None:
        """A table as this run has it so far."""
        parts = self.after.parts.get(table)
        return parts and read_parts(self.spark, self.warehouse_dir, table, parts)

    def replace(self, table: str, rows: DataFrame) -> None:
        self.after.parts[table] = (write_part(rows, self.warehouse_dir, table, self.after.run_id),)

    def merge(self, table: str, changes: DataFrame) -> None:
        """Let ``changes`` replace the rows with their keys, writing no other rows unless many have changed."""
        stored = self.after.parts.get(table, ())
        added = write_part(changes, self.warehouse_dir, table, self.after.run_id)
        if stored and not added.rows:
            return
        self.after.parts[table] = parts = (*stored, added)
        if sum(p.rows for p in parts[1:]) > REWRITE_SHARE * parts[0].rows:
            self.replace(table, read_parts(self.spark, self.warehouse_dir, table, parts))

    def commit_if_changed(self) -> None:
        if self.after.parts != self.before.parts or self.after.last_loads != self.before.last_loads:
            commit(self.spark, self.warehouse_dir, self.after)


def _silver_changes(feed: Feed, accepted: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """The cleaned rows that a run's accepted rows bring into a silver table, the last of each cleaned key."""
    if feed is CUSTOMERS:
        chosen = first_per_key(accepted.where(F.col("cst_id").isNotNull()), ["cst_id"],
                               [F.col(BATCH_DAY).desc(), *silver.customer_preference()])
        return silver.clean_customers(chosen, as_of).drop(BATCH_DAY)
    clean = {
        SALES.name: silver.clean_sales,
        DEMOGRAPHICS.name: lambda rows: silver.clean_demographics(rows, run_ts),
        LOCATIONS.name: lambda rows: silver.clean_locations(rows, run_ts),
        CATEGORIES.name: lambda rows: silver.clean_categories(rows, run_ts),
    }[feed.name]
    return keep_latest_batch(clean(accepted), SILVER_KEYS[feed.name]).drop(BATCH_DAY)


def _opened_versions(feed: Feed, previous_bronze: DataFrame | None, accepted: DataFrame, as_of: dt.date) -> DataFrame:
    """The silver rows of each of this run's batches, which open new versions in the feed's history."""
    if feed is CUSTOMERS:
        return silver.customer_rows_per_batch(accepted, as_of).select(*silver.CUSTOMER_COLUMNS)
    # A version's end date depends on all versions of its product, so those loaded before take part.
    if previous_bronze is not None:
        accepted = accepted.unionByName(previous_bronze.withColumn(BATCH_DAY, F.lit(LOADED_BEFORE)))
    return history.product_versions(accepted)


def _merge_rows(run: _Run, feed: Feed, accepted: DataFrame, as_of: dt.date, run_ts: dt.datetime,
                late: bool = False) -> None:
    """Merge accepted rows, tagged with their batch, into the feed's bronze, silver and history tables.

    ``late`` rows never replace newer ones in silver, where other keys may meet than in bronze.
    """
    bronze_name, silver_name = BRONZE_NAMES[feed.name], SILVER_NAMES[feed.name]
    opened = None
    if feed.name in HISTORY_NAMES:
        opened = _opened_versions(feed, run.read(bronze_name), accepted, as_of)
    run.merge(bronze_name, keep_latest_batch(accepted, feed.keys).drop(BATCH_DAY))
    if feed is PRODUCTS:
        run.replace(silver_name, silver.silver_products_from_bronze(run.read(bronze_name)))
    else:
        changes = _silver_changes(feed, accepted, as_of, run_ts)
        if late:
            changes = newer_than_target(changes, run.read(silver_name), SILVER_KEYS[feed.name])
        run.merge(silver_name, changes)
    if opened is not None:
        name = HISTORY_NAMES[feed.name]
        run.merge(name, snapshot_changes(run.read(name), opened, feed.keys))


def _merge_new_batches(run: _Run, feed: Feed, raw: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> None:
    """Merge one feed's new batches into its tables.

    Only the new batches are read to decide what loads: the bronze table's
    largest accepted stamp is kept in the commit log, so no run scans the
    stored table for it. The first run writes all tables, even empty ones.
    """
    bronze_name = BRONZE_NAMES[feed.name]
    watermark = run.before.watermarks.get(bronze_name)
    start = None if watermark is None else F.lit(watermark).cast("timestamp")
    fresh = with_batch_day(raw if start is None else raw.where(F.col(STAMP) > start))
    accepted = materialize(accepted_rows(fresh, start), f"accepted-{feed.name}")
    newest, latest_stamp = accepted.agg(F.max(BATCH_DAY), F.max(STAMP)).first()
    if newest is not None or bronze_name not in run.before.parts:
        _merge_rows(run, feed, accepted, as_of, run_ts)
        for name in (BRONZE_NAMES, SILVER_NAMES, HISTORY_NAMES):
            if feed.name in name:
                run.after.last_days[name[feed.name]] = newest
        # Only later stamps were accepted.
        run.after.watermarks[bronze_name] = latest_stamp or watermark
    discard(accepted)


def _merge_feeds(run: _Run, feeds: dict[str, DataFrame], as_of: dt.date, run_ts: dt.datetime) -> None:
    # Feeds are independent up to silver, so their merges run side by side.
    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        list(pool.map(lambda name: _merge_new_batches(run, FEEDS[name], feeds[name], as_of, run_ts), feeds))


def _build_star_schema(run: _Run) -> None:
    """Rebuild the dimensions and the fact in full, unless they are as new as the silver tables."""
    parts = run.after.parts
    newest_silver = max(parts[name][-1].run_id for name in SILVER_NAMES.values())
    if all(name in parts and parts[name][-1].run_id >= newest_silver for name in GOLD_NAMES):
        return
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [pool.submit(lambda: run.replace("dim_customers", star.dim_customers(
                    run.read("silver_customers"), run.read("silver_demographics"), run.read("silver_locations")))),
                pool.submit(lambda: run.replace("dim_products", star.dim_products(
                    run.read("silver_products"), run.read("silver_categories"))))]
        for job in jobs:
            job.result()
    run.replace("fact_sales", star.fact_sales(run.read("silver_sales"), run.read("dim_products"), run.read("dim_customers")))


def load_feeds(spark: SparkSession, feeds: dict[str, DataFrame], warehouse_dir: str,
               as_of: dt.date = settings.DEFAULT_AS_OF, run_ts: dt.datetime = settings.DEFAULT_RUN_TS) -> None:
    """Merge the new batches of some feeds, given by name, into their own tables.

    The dimensions and the fact stay as they are until the next full refresh.
    """
    run = _Run(spark, warehouse_dir)
    _merge_feeds(run, feeds, as_of, run_ts)
    run.commit_if_changed()


def refresh_warehouse(spark: SparkSession, feeds: RawFeeds, warehouse_dir: str,
                      as_of: dt.date = settings.DEFAULT_AS_OF, run_ts: dt.datetime = settings.DEFAULT_RUN_TS,
                      loads: dict[str, int] | None = None) -> DataFrame:
    """Run one refresh and return the row count of every warehouse table after it.

    ``loads`` names, by feed, the last load of landed files that ``feeds``
    hold; it is committed together with the tables.
    """
    run = _Run(spark, warehouse_dir)
    _merge_feeds(run, feeds.by_feed(), as_of, run_ts)
    run.after.last_loads.update({BRONZE_NAMES[name]: load for name, load in (loads or {}).items()})
    _build_star_schema(run)
    run.commit_if_changed()
    return table_counts(spark, warehouse_dir)


def refresh_from_raw_tables(spark: SparkSession, raw_root: str, warehouse_dir: str,
                            as_of: dt.date = settings.DEFAULT_AS_OF,
                            run_ts: dt.datetime = settings.DEFAULT_RUN_TS) -> DataFrame:
    """The daily refresh over raw tables stored by the feed-file loader (partitioned by arrival day).

    Only rows stamped after the last committed ones load; the filter on the
    stamp reaches the scan, which skips the row groups of earlier loads.
    """
    from trailmart.streaming.feed_files import read_raw_feed

    feeds = RawFeeds(*(read_raw_feed(spark, raw_root, feed) for feed in
                       (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)))
    return refresh_warehouse(spark, feeds, warehouse_dir, as_of, run_ts)


def recover_late_rows(spark: SparkSession, feeds: RawFeeds, warehouse_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                      run_ts: dt.datetime = settings.DEFAULT_RUN_TS) -> DataFrame:
    """Merge rows that the refreshes skipped as late, unless newer data has replaced them meanwhile.

    Returns per feed how many rows were skipped, recovered and obsolete, and the
    bronze table's rows afterwards. Recovered rows go on into silver and the
    histories, and the star schema is rebuilt. A second repair changes nothing.
    """
    run = _Run(spark, warehouse_dir)

    def repair(feed: Feed, raw: DataFrame) -> tuple[str, int, int]:
        bronze = run.read(BRONZE_NAMES[feed.name])
        skipped = materialize(skipped_rows(with_batch_day(raw)).drop(BATCH_DAY), f"late-{feed.name}")
        # One batch for all: which of them is newest is already decided, by stamp.
        recovered = materialize(recoverable_rows(skipped, bronze, feed.keys).withColumn(BATCH_DAY, F.lit(LOADED_BEFORE)),
                                f"recovered-{feed.name}")
        counts = skipped.count(), recovered.count()
        if counts[1]:
            _merge_rows(run, feed, recovered, as_of, run_ts, late=True)
        discard(skipped)
        discard(recovered)
        return feed.name, *counts

    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        found = list(pool.map(lambda item: repair(FEEDS[item[0]], item[1]), feeds.by_feed().items()))
    _build_star_schema(run)
    run.commit_if_changed()
    rows = [(name, skipped, recovered, skipped - recovered, run.read(BRONZE_NAMES[name]).count())
            for name, skipped, recovered in found]
    return spark.createDataFrame(
        rows, "feed string, skipped_rows long, recovered_rows long, obsolete_rows long, bronze_rows long")


def table_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows of every committed warehouse table."""
    state = committed_state(spark, warehouse_dir)
    if state is None:
        return spark.createDataFrame([], "table_name string, rows long")
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(lambda t: (t, read_parts(spark, warehouse_dir, t, state.parts[t]).count()), TABLE_ORDER))
    return spark.createDataFrame(counts, "table_name string, rows long")
