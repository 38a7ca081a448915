"""Session helpers: where jobs keep the tables they materialize."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


# Settings the jobs are designed around; pass them to the session builder (or spark-submit --conf).
RECOMMENDED_SETTINGS = {
    # Re-plan at runtime: size-checked broadcast of small join sides, coalesced shuffle partitions,
    # and split skewed join partitions (the reseller customer, NULL fact keys).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Month buckets and stamps are UTC.
    "spark.sql.session.timeZone": "UTC",
}

# Codec of the stored tables; they take about a quarter less room than with Spark's default.
COMPRESSION = "zstd"


def build_session(app_name: str = "trailmart", **extra: str) -> SparkSession:
    """A session with the recommended settings plus ``extra``, e.g.
    ``build_session(**{"spark.checkpoint.dir": "hdfs:///warehouse/checkpoints"})``."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, reachable from every executor."""
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return base.rstrip("/")


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Look up many single files in a few tasks per core.

    Spark starts a task for each file by default, which takes far longer than
    the lookup when thousands have landed.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _file_system(spark: SparkSession, location: str):
    """Spark's handle of a path and the file system that holds it."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(context._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether there is a file or folder at ``location``, in any store that Spark reads."""
    path, files = _file_system(spark, location)
    return files.exists(path)


def table_state(spark: SparkSession, location: str) -> tuple[int, int]:
    """When a stored table last changed and its bytes, to notice that it has been written anew."""
    path, files = _file_system(spark, location)
    return files.getFileStatus(path).getModificationTime(), files.getContentSummary(path).getLength()


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# Folders that this process wrote for its own use, by their unique names.
_written: dict[str, str] = {}


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a checkpoint, so a lost executor never forces
    the plan before it to rerun, and later readers still get column pruning
    and filter pushdown.
    """
    spark = df.sparkSession
    folder = f"{name}-{uuid.uuid4().hex[:12]}"
    path = _written[folder] = f"{shared_dir(spark)}/tables/{folder}"
    df.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def discard(stored: DataFrame) -> None:
    """Remove a table that ``materialize`` wrote in this process and that nothing will read again.

    Any other table is left alone.
    """
    for folder in {os.path.basename(os.path.dirname(file)) for file in stored.inputFiles()} & set(_written):
        path, files = _file_system(stored.sparkSession, _written.pop(folder))
        files.delete(path, True)
