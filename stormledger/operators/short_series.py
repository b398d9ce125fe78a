"""Vectorized cleaning of series known to fit in a single task.

Bronze rows are shuffled once, before they are exploded. Each task sorts its payloads by series, then decodes
and repairs them in Arrow batches. Only irregular payloads are decoded row by row, before the sort.
Spark never sorts or buffers the exploded daily rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from stormledger.functions.dates import parse_date
from stormledger.functions.regular_payloads import is_regular_payload
from stormledger.functions.series import (
    decode_regular_payloads,
    interpolate_values,
    first_occurrences,
    fill_missing_dates,
    split_series_by_defect,
    explode_days,
    rebatch_by_series,
)
from stormledger.operators.unnesting import SERIES_KEY, parse_series_payloads

MIN_TASK_PAYLOADS = 2_000
MAX_TASK_PAYLOADS = 100_000

# Sort by run first, so that a task writing output partitioned by run can write its files sequentially.
_RUN_AND_NAME = ["run_date", "city"]
_ORIGIN = [*SERIES_KEY, "source_seq", "day_index", "admin_name", "lat", "lng"]

_ADDED_TYPES = {
    "day_index": IntegerType(),
    "given_date": DateType(),
    "forecast_date": DateType(),
    "repair": StringType(),
    "copies": LongType(),
    "filled_values": IntegerType(),
}


def repaired_days(bronze_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return every daily row with its ``given_date``, repaired ``forecast_date`` and the ``repair`` applied."""
    return _days(
        bronze_df,
        metrics,
        lambda batch: batch,
        ["given_date", *metrics, "forecast_date", "repair"],
    )


def first_days(bronze_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Deduplicate by series and repaired date, keeping the first row to arrive and counting its ``copies``."""
    return _days(
        bronze_df, metrics, first_occurrences, [*metrics, "forecast_date", "copies"]
    )


def filled_days(bronze_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the rows of ``first_days`` with missing metrics interpolated and counted in ``filled_values``."""
    columns = ["forecast_date", *metrics, "copies", "filled_values"]
    return _days(
        bronze_df,
        metrics,
        lambda batch: interpolate_values(first_occurrences(batch), metrics),
        columns,
    )


def _days(
    bronze_df: DataFrame,
    metrics: Sequence[str],
    postprocess: Callable[[pa.RecordBatch], pa.RecordBatch],
    columns: list[str],
) -> DataFrame:
    """Explode payloads into days, repair dates, apply ``postprocess``, and select ``_ORIGIN`` plus ``columns``."""
    is_text = isinstance(bronze_df.schema["daily"].dataType, StringType)
    regular_text = (
        F.when(F.isnotnull("city") & is_regular_payload(F.col("daily")), F.col("daily"))
        if is_text
        else F.lit(None)
    )
    partitioned_df = bronze_df.repartition(
        _get_partition_count(bronze_df), *_RUN_AND_NAME
    ).withColumn("regular_text", regular_text.cast("string"))
    payloads_df = parse_series_payloads(
        partitioned_df, metrics, only=F.isnull("regular_text")
    )
    arrays = {"given_date": F.transform("lists.dates", parse_date)}
    arrays |= {metric: F.col("lists.values")[i] for i, metric in enumerate(metrics)}
    valid_arrays = (
        F.when(F.isnull("defect"), values).alias(name)
        for name, values in arrays.items()
    )
    input_df = payloads_df.select(
        *_RUN_AND_NAME,
        "source_seq",
        "admin_name",
        "lat",
        "lng",
        "defect",
        *valid_arrays,
        "regular_text",
    )

    output_columns = [*_ORIGIN, *columns]
    column_types = {
        field.name: field.dataType for field in input_df.schema
    } | _ADDED_TYPES
    column_types |= dict.fromkeys(metrics, DoubleType())

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_series(batches, _RUN_AND_NAME):
            yield postprocess(
                fill_missing_dates(
                    explode_days(
                        split_series_by_defect(decode_regular_payloads(batch, metrics))
                    )
                )
            ).select(output_columns)

    return input_df.sortWithinPartitions(
        *(f"`{name}`" for name in input_df.columns)
    ).mapInArrow(
        process_batches,
        StructType([StructField(name, column_types[name]) for name in output_columns]),
    )


def _get_partition_count(bronze_df: DataFrame) -> int:
    """Choose a partition count that bounds task size and balances tasks across cores. Counting reads no payloads.

    Spark would size partitions by compressed bytes, leaving a few straggler tasks at the end.
    """
    row_count = max(bronze_df.count(), 1)
    num_cores = bronze_df.sparkSession.sparkContext.defaultParallelism
    return min(
        math.ceil(row_count / MIN_TASK_PAYLOADS),
        num_cores * math.ceil(row_count / (num_cores * MAX_TASK_PAYLOADS)),
    )
