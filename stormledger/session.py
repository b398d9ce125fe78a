"""Spark session setup, library settings and helpers for the cluster's shared directory."""

import functools
import logging
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import SparkConf, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SHARED_DIR = "spark.checkpoint.dir"
LAKE_DIR = "spark.stormledger.lake.dir"
WAREHOUSE_DIR = "spark.stormledger.warehouse.dir"
DATABASE_URL = "spark.stormledger.database.url"
SERVICE_URL = "spark.stormledger.service.url"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

MAX_BROADCAST_ROWS = 100_000
MAX_OPEN_FILES = 32

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    conf = SparkConf().setAll(list((RECOMMENDED_SETTINGS | (settings or {})).items()))
    return SparkSession.builder.appName("stormledger").config(conf=conf).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(f"set {SHARED_DIR} to a folder that all executors share")
    return local_dir()


@functools.cache
def local_dir() -> str:
    """Return this process's temporary directory. For local mode only."""
    return tempfile.mkdtemp(prefix="stormledger-")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, logging it so the output can be found."""
    path = f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    log.info("writing to %s", path)
    return path


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new path in the shared directory and read it back."""
    path = new_output_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def partitioned_writer(rows: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer partitioned by ``partition_cols`` that uses concurrent output file writers.

    By default, each task buffers and sorts all its rows before writing. With concurrent writers, it only falls
    back to sorting at ``MAX_OPEN_FILES`` partition values. The session config is set if absent and not restored.
    """
    conf = rows.sparkSession.conf
    conf.set(OPEN_FILES, conf.get(OPEN_FILES, str(MAX_OPEN_FILES)))
    return rows.write.partitionBy(*partition_cols)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Spark can't estimate the size of a large table after a selective operation, and would shuffle the
    other side of the join before runtime statistics are available.
    """
    return rows.hint("broadcast") if rows.count() <= MAX_BROADCAST_ROWS else rows


def repartition_if_small(df: DataFrame, *order: str) -> DataFrame:
    """Repartition ahead of expensive work if there are at most half as many partitions as cores.

    If ``order`` is given, range-partition by those columns to keep adjacent rows together.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return (
        df.repartitionByRange(parallelism, *order)
        if order
        else df.repartition(parallelism)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
