"""Queries for hazard categories, risk scores and weather descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions import weather_codes
from stormledger.functions.hazards import RiskModel
from stormledger.operators import scoring
from stormledger.plans import refine
from stormledger.queries.workspace import create_lake
from stormledger.sources.tables import read_table


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from all cleaned runs, adding three hazard categories and a risk score to each forecast."""
    lake = create_lake(spark)
    refine.score(lake, read_table(spark, data_dir, "silver_forecasts"))
    return lake.gold.read().drop("extracted_at")


def risk_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's rain, wind and temperature risk, and the hazard that contributes most."""
    return scoring.explain_risk(read_table(spark, data_dir, "silver_forecasts")).select(
        "source_seq",
        "run_date",
        "city",
        "forecast_date",
        "rain_risk",
        "wind_risk",
        "temp_risk",
        "main_hazard",
    )


def describe_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored forecast with a human-readable description of its weather code."""
    description = weather_codes.describe(F.col("weather_code")).alias("description")
    facts = read_table(spark, data_dir, "weather_details")
    return facts.select("id", "city_id", "forecast_date", "weather_code", description)


def rescore_stored_facts(
    spark: SparkSession,
    data_dir: str,
    rain_weight: float = 0.5,
    wind_weight: float = 0.3,
    temperature_weight: float = 0.2,
) -> DataFrame:
    """Rescore stored facts with the given weights and report which alerts would be raised or cleared."""
    model = RiskModel(rain_weight, wind_weight, temperature_weight)
    return scoring.rescore(read_table(spark, data_dir, "weather_details"), model)
