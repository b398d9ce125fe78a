"""Clean series that may be too long for a single task, using one row per day.

Each series is partitioned into slices of consecutive payloads, so no task has to hold all of it. Each slice
repairs its dates using a one-row summary of the preceding slices. Duplicates are dropped by partial aggregation.
Each slice then fills missing values using a second summary with the nearest non-null values on either side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.control import first_matching_label
from stormledger.operators.ordering import first_per_key
from stormledger.operators.unnesting import SERIES_KEY, parse_payload_days
from stormledger.session import broadcast_if_small, checkpoint_reliably

_ARRIVAL = ["source_seq", "day_index"]
_SLICE = ["series", "slice"]


def repaired_days(bronze: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return every day with its ``given_date``, its repaired ``forecast_date`` and the ``repair`` applied."""
    return _repair_dates_by_slice(bronze, metrics).drop("slice")


def first_days(bronze: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Deduplicate by series and repaired date, keeping the first row to arrive and the row count as ``copies``."""
    return _deduplicate_sliced_days(bronze, metrics).drop("slice")


def filled_days(bronze: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the rows of ``first_days`` with missing metrics interpolated and counted in ``filled_values``.

    The next value comes from ``lead``, which runs in linear time; an unbounded following frame would be quadratic.
    """
    window_spec = f"PARTITION BY {', '.join(_SLICE)} ORDER BY {', '.join(_ARRIVAL)}"
    neighbour_exprs = []
    fill_exprs = []
    fill_flags = []
    for i, metric in enumerate(metrics):
        y = f"`{metric}`"
        a = f"previous_{i}"
        b = f"next_{i}"
        point = f"nvl2({y}, named_struct('x', x, 'y', {y}), NULL)"
        previous = (
            f"last({point}) IGNORE NULLS OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        )
        neighbour_exprs.append(f"coalesce({previous}, before_{i}) AS {a}")
        neighbour_exprs.append(
            f"coalesce(lead({point}) IGNORE NULLS OVER ({window_spec}), after_{i}) AS {b}"
        )
        fill_exprs.append(
            f"coalesce({y}, ({b}.y - {a}.y) / ({b}.x - {a}.x) * (x - {a}.x) + {a}.y, {a}.y, {b}.y) AS {y}"
        )
        fill_flags.append(f"int({y} IS NULL AND coalesce({a}.y, {b}.y) IS NOT NULL)")

    days = _deduplicate_sliced_days(bronze, metrics)
    passthrough_cols = days.drop("slice", *metrics).columns
    days = days.withColumn("series", F.struct(*SERIES_KEY)).selectExpr(
        "*", f"double(row_number() OVER ({window_spec})) AS x"
    )
    days = checkpoint_reliably(days)
    return (
        days.join(
            broadcast_if_small(
                checkpoint_reliably(_find_slice_boundary_values(days, metrics))
            ),
            _SLICE,
        )
        .withColumn("x", F.col("x") + F.col("offset"))
        .selectExpr("*", *neighbour_exprs)
        .selectExpr(
            *passthrough_cols, *fill_exprs, f"{' + '.join(fill_flags)} AS filled_values"
        )
    )


def _repair_dates_by_slice(bronze: DataFrame, metrics: Sequence[str]) -> DataFrame:
    payloads = parse_payload_days(_partition_into_slices(bronze), metrics)
    days = payloads.withColumn("series", F.struct(*SERIES_KEY)).select(
        *_SLICE, F.inline_outer("days")
    )
    # Range boundaries are sampled, so checkpoint to ensure that both reads see the same slices.
    days = checkpoint_reliably(_with_date_anchor(days))
    inferred_epoch_day = F.coalesce("anchor", "inherited_anchor") + F.col("position")
    date_candidates = {
        "kept": F.col("given_date"),
        "forward": F.date_from_unix_date(inferred_epoch_day.try_cast("int")),
        "backward": F.col("first_date"),
    }
    repair = first_matching_label(
        {label: date.isNotNull() for label, date in date_candidates.items()}
    ).otherwise("none")
    return (
        days.drop("first_date")
        .join(
            broadcast_if_small(checkpoint_reliably(_compute_slice_context(days))),
            _SLICE,
        )
        .select(
            "*",
            "series.*",
            F.coalesce(*date_candidates.values()).alias("forecast_date"),
            repair.alias("repair"),
        )
        .drop("series", "position", "anchor", "inherited_anchor", "first_date")
    )


def _deduplicate_sliced_days(bronze: DataFrame, metrics: Sequence[str]) -> DataFrame:
    days = _repair_dates_by_slice(bronze, metrics).drop("given_date", "repair")
    return first_per_key(
        days, [*SERIES_KEY, "forecast_date"], F.struct(*_ARRIVAL), copies=F.count("*")
    )


def _partition_into_slices(bronze: DataFrame) -> DataFrame:
    """Range-partition rows by series and arrival order into evenly sized slices, with one task per ``slice``.

    A window's default hash partitioning would assign several slices to some tasks and none to others.
    """
    num_partitions = int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = bronze.repartitionByRange(
        num_partitions, "city", "run_date", "source_seq"
    )
    return partitioned.withColumn("slice", F.spark_partition_id()).repartitionById(
        num_partitions, "slice"
    )


def _with_date_anchor(days: DataFrame) -> DataFrame:
    """Add each row's ``position`` in its slice, the slice's ``first_date``, and the row's ``anchor``.

    The anchor is the epoch day of position 0, derived from the last row with a date, so anchor plus
    position extrapolates the date forward. It is null before the slice's first non-null date.
    """
    slice_window = Window.partitionBy(*_SLICE).orderBy(*_ARRIVAL)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return days.withColumn("position", F.row_number().over(slice_window)).withColumns(
        {
            "anchor": F.last(F.unix_date("given_date") - F.col("position"), True).over(
                running_window
            ),
            "first_date": F.first("given_date", True).over(full_window),
        }
    )


def _compute_slice_context(days: DataFrame) -> DataFrame:
    """Return the anchor each slice inherits from the preceding slices, and the first date of its series."""
    slices = days.groupBy(*_SLICE).agg(
        F.count("*").alias("size"),
        F.max_by("anchor", "position").alias("anchor"),
        F.min("first_date").alias("first_date"),
    )
    series_window = Window.partitionBy("series").orderBy("slice")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.col("offset")
    return slices.withColumn(
        "offset", F.sum("size").over(series_window) - F.col("size")
    ).select(
        "series",
        "slice",
        (F.last(F.col("anchor") - offset, True).over(preceding_window) + offset).alias(
            "inherited_anchor"
        ),
        F.first("first_date", True).over(full_window).alias("first_date"),
    )


def _find_slice_boundary_values(days: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each slice's ``offset`` in its series, and each metric's nearest non-null point before and after it."""
    series_window = Window.partitionBy("series").orderBy("slice")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    endpoint_aggs, boundary_cols = [], []
    for i, metric in enumerate(metrics):
        y = F.col(f"`{metric}`")
        point = F.when(y.isNotNull(), F.struct("x", y.alias("y")))
        endpoint_aggs += [
            F.min(point).alias(f"first_{i}"),
            F.max(point).alias(f"last_{i}"),
        ]
        first, last = (
            endpoint.withField("x", endpoint["x"] + F.col("offset"))
            for endpoint in map(F.col, (f"first_{i}", f"last_{i}"))
        )
        boundary_cols.append(
            F.last(last, True).over(preceding_window).alias(f"before_{i}")
        )
        boundary_cols.append(
            F.last(first, True)
            .over(preceding_window.orderBy(F.desc("slice")))
            .alias(f"after_{i}")
        )
    slices = days.groupBy(*_SLICE).agg(F.count("*").alias("size"), *endpoint_aggs)
    return slices.withColumn(
        "offset", F.sum("size").over(series_window) - F.col("size")
    ).select(*_SLICE, "offset", *boundary_cols)
