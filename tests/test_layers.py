"""Tests for writing a layer partitioned by run date."""

import time

from pyspark.sql import functions as F

from stormledger.session import MAX_OPEN_FILES, OPEN_FILES
from stormledger.sources.layers import Layer
from tests.building import day
from tests.comparing import ordered


def make_interleaved_runs(spark, num_rows, num_runs):
    run_date = F.date_add(F.lit(day(1)), (F.col("id") % num_runs).cast("int"))
    return spark.range(num_rows, numPartitions=1).withColumn("run_date", run_date)


def test_task_starts_writing_before_consuming_all_input(spark, tmp_path):
    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while not any(tmp_path.rglob("*.parquet")):
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds all its rows")
            time.sleep(0.1)

    spark.conf.unset(OPEN_FILES)
    df = make_interleaved_runs(spark, 200_000, 3)
    layer = Layer(spark, f"{tmp_path}/layer", df.schema)
    layer.write(df.mapInArrow(yield_then_wait_for_files, df.schema))
    assert layer.read().count() == 200_000


def test_writes_all_rows_when_partitions_exceed_max_open_files(spark, tmp_path):
    df = make_interleaved_runs(spark, 500, MAX_OPEN_FILES + 5)
    layer = Layer(spark, f"{tmp_path}/layer", df.schema)
    layer.write(df)
    assert ordered(layer.read()) == ordered(df)
