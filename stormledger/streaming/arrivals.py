"""Streaming reads from a landing directory, and replay of a stored backlog into it."""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormledger.session import (
    new_output_path,
    partitioned_writer,
    repartition_if_small,
)
from stormledger.sources.files import Folder


def read_landing_stream(
    spark: SparkSession, landing: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Read deliveries from a landing directory as a stream.

    A delivery is a directory of Parquet files staged elsewhere and atomically renamed into place, so a
    micro-batch never sees a partial delivery. Setting ``max_bytes`` caps the micro-batch size and may split a
    delivery, so leave it unset for jobs that need complete runs.
    """
    # By default, Spark would skip a late delivery whose files are a week older than the newest file.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(landing)


def deliver(
    backlog: DataFrame, order: Column, landing: str, deliveries: int
) -> Iterator[str]:
    """Replay a backlog into a landing directory in similarly sized deliveries, yielding each path as it lands.

    Rows are range-partitioned by the numeric ``order`` column, so equal values stay in the same delivery. The
    landing directory must be on the same file system as the session's shared directory.
    """
    spark = backlog.sparkSession
    replay_id = uuid.uuid4().hex
    staging_dir = Folder(spark, new_output_path(spark, "outbox"))
    quantiles = [(index + 1) / deliveries for index in range(deliveries)]
    upper_bounds = (
        backlog.agg(F.percentile_approx(order, quantiles, 100)).first()[0] or []
    )
    partition_id = sum(
        ((order > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    partitioned_writer(
        repartition_if_small(backlog).withColumn("part", partition_id), "part"
    ).parquet(staging_dir.path)

    for index in range(deliveries):
        if staging_dir.has(f"part={index}"):
            delivery_path = f"{landing}/{replay_id}-{index}"
            staging_dir.move(f"part={index}", delivery_path)
            yield delivery_path
