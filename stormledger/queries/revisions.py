"""Queries for forecast revisions across runs and forecast reliability by lead time."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import revisions
from stormledger.operators.scoring import with_risk_score
from stormledger.session import materialize_to_parquet
from stormledger.sources.tables import read_table


def forecast_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the history that loads overwrite: each version per city and date, with validity period and scores."""
    history = revisions.history(
        with_risk_score(read_table(spark, data_dir, "silver_forecasts"))
    )
    return materialize_to_parquet(history, "revision-history")


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of early forecasts against the same-day forecast, per metric and lead time in days."""
    return revisions.drift_by_lead(read_table(spark, data_dir, "silver_forecasts"))


def alert_reliability_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early alert hits, false alarms and misses against the same-day forecast, per region and lead time."""
    return revisions.alert_reliability(
        with_risk_score(read_table(spark, data_dir, "silver_forecasts"))
    )
