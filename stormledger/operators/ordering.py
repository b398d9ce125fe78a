"""Number, rank and deduplicate rows without shuffling a table or a large group into a single partition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.session import checkpoint_reliably, create_small_df

MAX_SEGMENT_ROWS = 100_000

# Orders the rows within a key. Use None when the rows are exact duplicates and any one can be kept.
SortKey = Column | str | None


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortKey = None, **extras: Column
) -> DataFrame:
    """Return the full row with the lowest ``order`` for each key, plus any extra aggregates.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in extras
    ]
    return _select_row_per_key(rows, keys, value_cols, order, extras).select(
        *keys, "_winner.*", *extras
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], **extras: Column) -> DataFrame:
    """Return the latest run's full row for each key, plus any extra aggregates. Assumes one row per key and run.

    If there are no string value columns, aggregating each column separately lets Spark use hash aggregation.
    """
    value_types = {
        name: dtype
        for name, dtype in rows.dtypes
        if name not in keys and name not in extras
    }
    if "string" in value_types.values():
        return first_per_key(rows, keys, -F.unix_date("run_date"), **extras)
    agg_exprs = {name: F.max_by(name, "run_date") for name in value_types} | extras
    return rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def build_lookup_table(
    rows: DataFrame, keys: Sequence[str], order: SortKey = None, **extras: Column
) -> DataFrame:
    """Deduplicate like ``first_per_key``, for the right side of a join whose left side may have a hot key.

    The join keys are projected from the selected row's struct. The join then plans its own shuffle instead of
    reusing the aggregation's, which adaptive query execution requires in order to split a skewed partition.
    """
    return _select_row_per_key(rows, keys, rows.columns, order, extras).select(
        "_winner.*", *extras
    )


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    within: str | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order`` must have no ties.

    A range-partitioned sort gives each task a contiguous segment to number. It scans the input twice, so
    materialize expensive inputs first. Numbering restarts for each value of ``within``, an optional
    low-cardinality column. Ungrouped input with a small known ``row_count`` uses one segment and no extra job.
    """
    if within is None and row_count is not None and row_count <= MAX_SEGMENT_ROWS:
        return (
            rows.repartition(1)
            .sortWithinPartitions(*order)
            .withColumn(output_col, F.monotonically_increasing_id() + 1)
        )
    group_cols = [within] if within else []
    return number_presorted_rows(
        rows.orderBy(*group_cols, *order),
        output_col,
        F.spark_partition_id(),
        group_cols,
    )


def number_presorted_rows(
    rows: DataFrame,
    output_col: str,
    segment_key: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Number presorted rows, given a sortable key that identifies each contiguous segment.

    A segment is a partition or a file, and only per-segment statistics are collected. The rows are
    checkpointed first, so that counting and numbering see the same segments.
    """
    keys = [*group_cols, "_stretch"]
    segmented = checkpoint_reliably(
        rows.withColumns(
            {"_stretch": segment_key, "_serial": F.monotonically_increasing_id()}
        )
    )
    segment_stats = segmented.groupBy(*keys).agg(
        F.min("_serial").alias("_shift"), F.count("*").alias("_size")
    )

    offsets, running_counts = [], Counter()
    for *group, segment_id, first_row_id, size in sorted(
        segment_stats.collect(), key=lambda row: row["_stretch"]
    ):
        offsets.append(
            (*group, segment_id, running_counts[tuple(group)] + 1 - first_row_id)
        )
        running_counts[tuple(group)] += size

    lookup = create_small_df(
        rows.sparkSession, offsets, segment_stats.drop("_size").schema
    )
    row_number = F.col("_serial") + F.col("_shift")
    return segmented.join(F.broadcast(lookup), keys).select(
        *rows.columns, row_number.alias(output_col)
    )


def top_k(rows: DataFrame, label_col: str, value_col: str, k: int) -> DataFrame:
    """Return ``rank``, label and value for the ``k`` highest values. Nulls sort last; the lowest label breaks ties."""
    entry = F.struct(
        F.isnull(value_col).alias("_missing"),
        (-F.col(value_col)).alias("_negated"),
        label_col,
        value_col,
    )
    top_rows = rows.select(entry.alias("entry")).orderBy("entry").limit(k)
    sorted_entries = top_rows.agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    ranked = sorted_entries.select(F.posexplode("entries").alias("place", "entry"))
    return ranked.select(
        (F.col("place") + 1).alias("rank"), f"entry.{label_col}", f"entry.{value_col}"
    )


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: SortKey,
    extras: dict[str, Column],
) -> DataFrame:
    extra_aggs = (expr.alias(name) for name, expr in extras.items())
    selected_row = (
        F.any_value(F.struct(*columns))
        if order is None
        else F.min_by(F.struct(*columns), order)
    )
    return rows.groupBy(*keys).agg(selected_row.alias("_winner"), *extra_aggs)
