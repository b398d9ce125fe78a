"""Example dashboard queries, filtered to the largest region in the sample data."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.queries import dashboard

SAMPLE_REGION = "Vessarine-Oltu"


def sample_region_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample region's forecasts with a risk score of at least 20."""
    return dashboard.filtered_records(spark, data_dir, SAMPLE_REGION, min_risk=20)


def sample_region_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region and city picker options for the sample region and a minimum risk score of 50."""
    return dashboard.dashboard_filter_options(
        spark, data_dir, SAMPLE_REGION, min_risk=50
    )
