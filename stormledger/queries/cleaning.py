"""Bronze-to-Silver cleaning queries: the full job, its individual steps, and data quality reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import cleaning, extra_metrics, quality, unnesting
from stormledger.plans import refine
from stormledger.queries.workspace import create_lake
from stormledger.schemas import METRICS
from stormledger.session import repartition_if_small
from stormledger.sources.tables import read_table

_ELEMENT = ("source_seq", "day_index", "run_date", "city")
_DAY = (*_ELEMENT, "admin_name", "lat", "lng", "forecast_date", *METRICS)


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_forecasts")


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver for each run that passes the quality gate: one row per city and date, with gaps interpolated."""
    lake = create_lake(spark)
    refine.clean(lake, _read_bronze(spark, data_dir))
    return lake.silver.read().drop("source_seq")


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine Bronze rows with unparseable payloads or mismatched array lengths, which would fail their run."""
    lake = create_lake(spark)
    refine.quarantine_payloads(lake, _read_bronze(spark, data_dir))
    return lake.bad_payloads.read()


def unnest_daily_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid payload into one typed row per forecast day, without repairing or dropping rows."""
    return unnesting.unnest(repartition_if_small(_read_bronze(spark, data_dir))).select(
        *_DAY
    )


def repair_forecast_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original and repaired dates, imputing missing ones from each city's adjacent rows in arrival order."""
    repaired_df = cleaning.repaired_days(_read_bronze(spark, data_dir))
    return repaired_df.select(*_ELEMENT, "given_date", "forecast_date", "repair")


def dedupe_city_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by run, city and date, keeping the first row to arrive and the row count per key."""
    return cleaning.first_days(_read_bronze(spark, data_dir)).select(*_DAY, "copies")


def interpolate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing metrics in each run's deduplicated rows and count the filled values per row."""
    cleaned_df = cleaning.filter_valid_days(
        cleaning.clean(_read_bronze(spark, data_dir))
    )
    return cleaned_df.select(*_ELEMENT, "forecast_date", *METRICS, "filled_values")


def interpolate_extra_metrics(
    spark: SparkSession, data_dir: str, extras: Sequence[str] = ("uv_index_max",)
) -> DataFrame:
    """Clean extra metrics the same way as the seven standard ones. A series with no values stays null."""
    cleaned_df = cleaning.filter_valid_days(
        cleaning.clean(_read_bronze(spark, data_dir), (*METRICS, *extras))
    )
    return cleaned_df.select("run_date", "city", "forecast_date", *extras)


def carry_all_metrics_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover each run's metrics, propagate them through Silver to Gold, and return them in long format."""
    lake = create_lake(spark, all_metrics=True)
    refine.clean(lake, _read_bronze(spark, data_dir))
    refine.score(lake, lake.silver.read())
    return extra_metrics.unpivot_metrics(lake.gold.read())


def clean_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each run keyed by city name and coordinates, so places sharing a name keep separate forecasts."""
    cleaned_df = cleaning.filter_valid_days(
        cleaning.clean_by_keys(_read_bronze(spark, data_dir), ["lat", "lng"])
    )
    return cleaned_df.select(
        "run_date", "city", "admin_name", "lat", "lng", "forecast_date", *METRICS
    )


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violation counts per rule and the quality gate verdict for each Bronze run."""
    return quality.build_quality_report(cleaning.clean(_read_bronze(spark, data_dir)))


def quarantine_gate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid rows to Silver, even from failing runs, and return the quarantined rows by violated rule."""
    lake = create_lake(spark)
    refine.clean_with_quarantine(lake, _read_bronze(spark, data_dir))
    violations_df = lake.violations.read()
    return violations_df.select(
        "source_seq",
        "day_index",
        "rule",
        "run_date",
        "city",
        "forecast_date",
        "bad_value",
    )


def profile_payload_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the presence and completeness of each run's payload metrics, including unrequested ones."""
    return unnesting.profile_metrics(
        repartition_if_small(_read_bronze(spark, data_dir))
    )
