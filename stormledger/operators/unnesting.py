"""Explode Bronze payloads from one row per fetch into one typed row per forecast day.

``metrics`` lists the seven requested metrics, optionally followed by extra payload keys. The extra keys are
optional in a payload: a missing or short array yields nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormledger.functions import payloads
from stormledger.functions.control import evaluate_once
from stormledger.functions.dates import parse_date
from stormledger.functions.numbers import finite_or_null, parse_number
from stormledger.functions.payloads import DATES_KEY
from stormledger.schemas import METRICS

NO_CITY = "no_city"

# Including defect in the key isolates invalid rows, so they reach the quality gate without affecting valid series.
SERIES_KEY = ["city", "run_date", "defect"]


def decode(
    bronze_df: DataFrame, metrics: Sequence[str] = METRICS, only: Column | None = None
) -> DataFrame:
    """Parse the ``daily`` string or struct into ``lists`` and add ``defect``, which is null for valid payloads.

    ``daily`` may also be a struct of the text and its extra metric keys, in which case all arrays must have the
    same length. Rows that don't match the ``only`` predicate are not parsed and are marked as unreadable.
    """
    payload_type = bronze_df.schema["daily"].dataType
    num_required_metrics = len(METRICS)
    if not isinstance(payload_type, StructType):
        parsed = payloads.parse_text_payload(F.col("daily"), metrics)
    elif payload_type.names == payloads.KEYED_FIELDS:
        keys = F.concat(F.lit(list(METRICS)), "daily.further_keys")
        num_required_metrics = len(metrics)
        parsed = payloads.parse_payload_by_keys(
            F.col("daily.text"), keys, num_required_metrics
        )
    else:
        parsed = payloads.parse_struct_payload(
            F.col("daily"), payload_type.names, metrics
        )
    parsed = parsed if only is None else F.when(only, parsed)
    defect = payloads.defect(F.col("lists"), num_required_metrics)
    return bronze_df.withColumn("lists", evaluate_once(parsed)).withColumn(
        "defect", defect
    )


def unnest(bronze_df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Explode valid payloads into one row per array index. Invalid elements become null without affecting others."""
    valid_df = (
        decode(bronze_df, metrics)
        .filter(F.isnull("defect"))
        .withColumn("days", _build_days_array(metrics))
    )
    return valid_df.select(
        "run_date", "city", F.inline_outer("days")
    ).withColumnRenamed("given_date", "forecast_date")


def parse_series_payloads(
    bronze_df: DataFrame, metrics: Sequence[str], only: Column | None = None
) -> DataFrame:
    """Add ``lists`` and ``defect`` for cleaning, also treating a null city as a defect."""
    return decode(bronze_df, metrics, only).withColumn(
        "defect", F.coalesce("defect", F.when(F.isnull("city"), NO_CITY))
    )


def parse_payload_days(bronze_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add a ``days`` array to the output of ``parse_series_payloads``."""
    return parse_series_payloads(bronze_df, metrics).withColumn(
        "days", _build_days_array(metrics)
    )


def bad_payloads(bronze_df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return the Bronze rows that can't be unnested, with a ``reason`` of 'unreadable' or 'ragged'."""
    invalid_df = decode(bronze_df, metrics).filter(F.isnotnull("defect"))
    return invalid_df.select(
        "source_seq", "run_date", "city", F.col("defect").alias("reason"), "daily"
    )


def profile_metrics(
    bronze_df: DataFrame, requested_metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Profile the completeness and value range of every metric found in each run's readable payloads."""
    arrays_df = bronze_df.select(
        "run_date",
        F.explode(payloads.all_lists(F.col("daily"))).alias("metric", "list"),
    )
    elements_df = arrays_df.filter(F.col("metric") != DATES_KEY).select(
        "run_date", "metric", F.posexplode_outer("list").alias("position", "text")
    )
    return (
        elements_df.withColumn("number", parse_number(F.col("text")))
        .groupBy("run_date", "metric")
        .agg(
            F.col("metric").isin(list(requested_metrics)).alias("requested"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("payloads"),
            F.count("position").alias("elements"),
            F.count("number").alias("numbers"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def _build_days_array(metrics: Sequence[str]) -> Column:
    """Build an array of typed day structs from a decoded row. The structs sort in arrival order.

    A row with a defect or with no elements yields a single day with a null date and null metrics.
    """

    def build_day_struct(day_index: Column) -> Column:
        values = (
            finite_or_null(F.get(F.expr(f"lists.values[{i}]"), day_index))
            for i in range(len(metrics))
        )
        return F.struct(
            "source_seq",
            day_index.alias("day_index"),
            "admin_name",
            "lat",
            "lng",
            parse_date(F.get("lists.dates", day_index)).alias("given_date"),
            *(value.alias(metric) for metric, value in zip(metrics, values)),
        )

    day_indexes = F.sequence(F.lit(0), payloads.day_count(F.col("lists.dates")) - 1)
    return F.transform(
        F.when(F.isnull("defect"), day_indexes).otherwise(F.array(F.lit(None))),
        build_day_struct,
    )
