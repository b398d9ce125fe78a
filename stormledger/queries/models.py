"""Queries that train models on historical data, save them and apply them to later data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.weather_codes import is_known
from stormledger.learning import climate_zones, code_repair, holdout
from stormledger.learning.alert_odds import AlertOdds
from stormledger.learning.temperature_bias import TemperatureBias
from stormledger.operators.scoring import with_risk_score
from stormledger.session import new_output_path
from stormledger.sources.tables import read_table


def cluster_city_climates(
    spark: SparkSession, data_dir: str, zones: int = 8
) -> DataFrame:
    """Cluster cities by temperature, rain and wind into zones that can share an operating plan."""
    profiles = climate_zones.build_city_profiles(
        read_table(spark, data_dir, "weather_details")
    )
    assignments = climate_zones.assign_zones(profiles, zones)
    climate_zones.zone_centres(assignments).write.parquet(
        new_output_path(spark, "zone-centres")
    )
    return assignments


def learn_temperature_correction(
    spark: SparkSession, data_dir: str, days_held_out: int = 7
) -> DataFrame:
    """Fit a bias model on older runs and correct the holdout runs' early maximum temperature forecasts."""
    train_df, test_df = holdout.split_train_test_runs(
        read_table(spark, data_dir, "silver_forecasts"), days_held_out
    )
    model_path = new_output_path(spark, "temperature-bias")
    TemperatureBias.fit(train_df).save(model_path)
    return TemperatureBias.load(spark, model_path).correct(test_df)


def learn_alert_probability(
    spark: SparkSession, data_dir: str, days_held_out: int = 7
) -> DataFrame:
    """Train on older runs and predict the same-day alert probability for the holdout runs' early forecasts."""
    scored = with_risk_score(read_table(spark, data_dir, "silver_forecasts"))
    train_df, test_df = holdout.split_train_test_runs(scored, days_held_out)
    model = AlertOdds.fit(train_df)
    model.save(spark, new_output_path(spark, "alert-odds"))
    return model.predict(test_df)


def learn_weather_codes(
    spark: SparkSession, data_dir: str, days_held_out: int = 28
) -> DataFrame:
    """Predict weather codes for facts with a null or unknown code ('repair') and for recent facts ('holdout')."""
    facts = read_table(spark, data_dir, "weather_details")
    in_train_period = F.col("forecast_date") <= F.lit(
        holdout.get_cutoff_date(facts, "forecast_date", days_held_out)
    )
    has_known_code = is_known(F.col("weather_code"))
    model = code_repair.fit(facts.filter(in_train_period))
    if model is not None:
        model.save(new_output_path(spark, "weather-codes"))
    role = F.when(has_known_code, "holdout").otherwise("repair").alias("role")
    predictions = code_repair.predict(
        model, facts.filter(~(in_train_period & has_known_code))
    )
    return predictions.select("id", role, "weather_code", "predicted_code")
