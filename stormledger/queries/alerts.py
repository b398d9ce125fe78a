"""Regional, temporal and spatial queries over the stored alert and hazard history."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import diversions, episodes, regional, storms
from stormledger.operators.serving import Serving
from stormledger.session import materialize_to_parquet
from stormledger.sources.tables import read_star, read_table


def region_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's alert status and forecast counts by risk band."""
    return regional.get_alert_status(read_star(spark, data_dir))


def hazard_days_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the city-days in each temperature, rain and wind category per region and month."""
    return regional.count_hazard_days(Serving.of(read_star(spark, data_dir)))


def population_under_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of cities and the population under alert per region and date."""
    serving = Serving.of(read_star(spark, data_dir))
    return regional.compute_exposed_population(
        serving, read_table(spark, data_dir, "locations")
    )


def approx_risk_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the risk score per region and month, to validate thresholds."""
    return regional.score_percentiles(Serving.of(read_star(spark, data_dir)))


def approx_alerted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of alerted cities per region and week or month from materialized daily sketches."""
    sketches_df = regional.daily_alert_sketches(Serving.of(read_star(spark, data_dir)))
    return regional.alerted_cities(
        materialize_to_parquet(sketches_df, "alert-sketches")
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each city's consecutive alert days into episodes, with their duration and peak."""
    return episodes.find_alert_episodes(read_table(spark, data_dir, "weather_details"))


def reschedule_risky_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next low-risk day after each alerted city-day, for rescheduling deliveries."""
    return episodes.find_next_safe_days(read_table(spark, data_dir, "weather_details"))


def nearest_safe_city(
    spark: SparkSession, data_dir: str, max_metres: int = diversions.MAX_DISTANCE_METRES
) -> DataFrame:
    """For each alerted city-day, find the nearest city with low risk on the same day, for rerouting deliveries."""
    tables = (
        read_table(spark, data_dir, name) for name in ("cities", "weather_details")
    )
    return diversions.find_nearest_safe_cities(*tables, max_metres)


def track_storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster extreme-risk forecasts that are adjacent in space and time, so each storm system is reported once."""
    tables = (
        read_table(spark, data_dir, name) for name in ("cities", "weather_details")
    )
    return storms.detect_storm_systems(*tables)
