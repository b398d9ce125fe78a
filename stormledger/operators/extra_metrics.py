"""Discover each raw run's extra metrics and clean them the same way as the seven standard metrics.

Payload keys are arbitrary strings and may differ only in case, so they are never used as column names. Extra
metrics are held in numbered columns during cleaning, then combined into a single map column.
"""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions import payloads
from stormledger.operators import cleaning
from stormledger.schemas import EXTRA_METRICS, METRICS

# Limit on distinct (run, key) pairs. Exceeding it means that payloads are storing data in their keys.
MAX_FINDINGS = 100_000


def discover_extra_metrics(bronze: DataFrame) -> dict[date, list[str]]:
    """Map each run with extra metrics to its sorted payload keys, excluding the dates and standard metrics."""
    known_keys = [payloads.DATES_KEY, *METRICS]
    candidates = bronze.filter(
        payloads.may_have_unknown_keys(F.col("daily"), known_keys)
    )
    keys = candidates.select(
        "run_date",
        F.explode(F.map_keys(payloads.all_lists(F.col("daily")))).alias("key"),
    )
    run_key_pairs = (
        keys.filter(~F.col("key").isin(known_keys)).distinct().take(MAX_FINDINGS + 1)
    )
    if len(run_key_pairs) > MAX_FINDINGS:
        raise ValueError(
            f"the runs carry over {MAX_FINDINGS} extra metrics between them"
        )
    keys_by_run = defaultdict(list)
    for run, key in sorted(run_key_pairs):
        keys_by_run[run].append(key)
    return dict(keys_by_run)


def clean_with_extra_metrics(bronze: DataFrame) -> DataFrame:
    """Apply ``cleaning.clean`` and add a map from each of the run's extra metrics to its filled value.

    A payload is ragged if the list for any of its run's metrics is too long or too short. A missing, null or
    empty list counts as one element.
    """
    keys_by_run = discover_extra_metrics(bronze)
    extra_cols = [
        f"extra_{i}" for i in range(max(map(len, keys_by_run.values()), default=0))
    ]
    run_key_exprs = (
        F.when(F.col("run_date") == run, F.lit(keys))
        for run, keys in keys_by_run.items()
    )
    extra_keys = F.coalesce(*run_key_exprs, F.array().cast("array<string>"))

    # Cleaning scans its input several times, so defer parsing the payload until after its shuffle.
    payload_with_keys = F.struct(
        F.col("daily").alias("text"), extra_keys.alias("further_keys")
    )
    extra_values = F.slice(
        F.array(*extra_cols).cast("array<double>"), 1, F.size(extra_keys)
    )
    cleaned = cleaning.clean(
        bronze.withColumn("daily", payload_with_keys), (*METRICS, *extra_cols)
    )
    return cleaned.withColumn(
        EXTRA_METRICS, F.map_from_arrays(extra_keys, extra_values)
    ).drop(*extra_cols)


def unpivot_metrics(gold: DataFrame) -> DataFrame:
    """Unpivot the standard and extra metrics to one row per scored city-day and ``metric``."""
    standard_metrics = F.map_from_arrays(F.lit(list(METRICS)), F.array(*METRICS))
    metrics = F.explode(
        F.coalesce(F.map_concat(standard_metrics, EXTRA_METRICS), standard_metrics)
    ).alias("metric", "value")
    return gold.select("run_date", "city", "forecast_date", metrics, "risk_score")
