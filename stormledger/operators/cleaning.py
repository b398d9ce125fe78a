"""Clean raw runs: repair dates, deduplicate by city and date (keeping the first row), and fill missing metrics.

A *series* is all days for one run and city name, in arrival order. Cleaning follows that order and never
sorts by date. Nearly every series is a single payload, but locations with the same name share a series, which
can then hold much of a run. To handle this skew, payloads are counted first. Series with at most ``max_short``
payloads take the ``short_series`` fast path; ``long_series`` distributes the rest across many tasks. Both
implementations return the same rows.
"""

from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators import long_series, short_series
from stormledger.schemas import METRICS, PAYLOADS
from stormledger.session import broadcast_if_small, checkpoint_reliably

# The service returns at most 108 days per payload, so a short series is an array of at most 32,400 days.
MAX_SHORT_SERIES_SIZE = 300


def repaired_days(
    bronze: DataFrame,
    metrics: Sequence[str] = METRICS,
    max_short: int = MAX_SHORT_SERIES_SIZE,
) -> DataFrame:
    """Explode payloads into days with the original ``given_date``, repaired ``forecast_date`` and ``repair`` type.

    A missing date is the series' last known date plus one day per row ('forward'). Rows before the first
    known date are backfilled with it ('backward'). A series with no dates keeps null dates ('none').
    """
    return filter_valid_days(
        _apply_by_series_length(
            bronze, max_short, lambda strategy, df: strategy.repaired_days(df, metrics)
        )
    )


def first_days(
    bronze: DataFrame,
    metrics: Sequence[str] = METRICS,
    max_short: int = MAX_SHORT_SERIES_SIZE,
) -> DataFrame:
    """Deduplicate by run, city and repaired date, keeping the first row to arrive and counting its ``copies``."""
    return filter_valid_days(
        _apply_by_series_length(
            bronze, max_short, lambda strategy, df: strategy.first_days(df, metrics)
        )
    )


def clean(
    bronze: DataFrame,
    metrics: Sequence[str] = METRICS,
    max_short: int = MAX_SHORT_SERIES_SIZE,
) -> DataFrame:
    """Return the ``first_days`` rows with missing metrics filled and counted in ``filled_values``.

    Gaps are linearly interpolated by row position, not by date. Leading and trailing gaps take the
    nearest known value.

    Bronze rows that can't be cleaned are counted in rows with a non-null ``defect``, so the quality gate
    needs no second pass over the payloads. Use ``filter_valid_days`` to exclude those rows.
    """
    return _apply_by_series_length(
        bronze, max_short, lambda strategy, df: strategy.filled_days(df, metrics)
    )


def clean_by_keys(
    bronze: DataFrame, keys: Sequence[str], max_short: int = MAX_SHORT_SERIES_SIZE
) -> DataFrame:
    """Like ``clean``, but partition series by ``keys`` in addition to run and city name."""
    series_key = F.when(F.isnotnull("city"), F.struct("city", *keys))
    return clean(bronze.withColumn("city", series_key), max_short=max_short).withColumn(
        "city", F.col("city.city")
    )


def filter_valid_days(cleaned: DataFrame) -> DataFrame:
    """Keep only valid forecast days and drop the ``defect`` column."""
    return cleaned.filter(F.isnull("defect")).drop("defect")


def _apply_by_series_length(
    bronze: DataFrame,
    max_short: int,
    transform: Callable[[ModuleType, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to short and long series with their respective strategies. Counting skips the payload column."""
    bronze = bronze.select(*PAYLOADS.names)
    series_sizes = bronze.groupBy(
        F.col("city").alias("long_city"), F.col("run_date").alias("long_run")
    ).count()
    long_keys = checkpoint_reliably(
        series_sizes.filter(F.col("count") > max_short).drop("count")
    )
    if long_keys.isEmpty():
        return transform(short_series, bronze)
    long_keys = broadcast_if_small(long_keys)
    join_condition = F.col("city").eqNullSafe(F.col("long_city")) & (
        F.col("run_date") == F.col("long_run")
    )
    short_rows, long_rows = (
        bronze.join(long_keys, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return transform(short_series, short_rows).unionByName(
        transform(long_series, long_rows)
    )
