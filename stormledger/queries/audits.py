"""Data quality checks for the city list, incoming batches and warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import audits, dimensions
from stormledger.sources.tables import read_star, read_table


def audit_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ambiguous city names that would merge distinct locations into one series, or split one into several."""
    return audits.ambiguous_names(read_table(spark, data_dir, "locations"))


def check_batch_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities in each cleaned run that would violate the warehouse's not-null or name length constraints."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("silver_forecasts", "admin_regions", "cities")
    )
    return dimensions.find_constraint_violations(
        dimensions.get_city_occurrences(*tables)
    )


def audit_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report not-null, length, unique key, foreign key and label violations in the warehouse tables."""
    return audits.constraint_report(read_star(spark, data_dir))


def city_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored cities that were dropped from the city list or changed coordinates or region in it.

    Loads never update an existing city.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("locations", "admin_regions", "cities")
    )
    return audits.attribute_drift(*tables)


def forecast_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each city's stored history, for backfilling."""
    tables = (
        read_table(spark, data_dir, name) for name in ("cities", "weather_details")
    )
    return audits.coverage_gaps(*tables)


def stale_city_forecasts(
    spark: SparkSession, data_dir: str, needed_until: date | str | None = None
) -> DataFrame:
    """Find stored cities with stale forecasts, and how many days each is behind."""
    tables = (
        read_table(spark, data_dir, name) for name in ("cities", "weather_details")
    )
    return audits.stale_cities(*tables, needed_until)


def shadowed_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that get the forecast of another city with the same name, and the distance between the two."""
    return audits.shadowed_lines(read_table(spark, data_dir, "locations"))


def audit_unchecked_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impossible values that pass the quality gate in each run, and the alerts that depend on them."""
    return audits.unchecked_oddities(read_table(spark, data_dir, "silver_forecasts"))
