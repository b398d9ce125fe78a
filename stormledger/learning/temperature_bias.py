"""Bias correction for early maximum-temperature forecasts, by lead time and city."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.operators.revisions import join_settled_forecasts
from stormledger.session import checkpoint_reliably, run_concurrently, create_small_df

_TARGET_METRIC = "temperature_2m_max"
_LEAD_BIAS_SCHEMA = "lead_days int, lead_bias double"
_CITY_BIAS_SCHEMA = "city string, city_bias double"


@dataclass(frozen=True)
class TemperatureBias:
    """Additive bias model, stored as two DataFrames because its size grows with the number of cities."""

    by_lead: DataFrame
    by_city: DataFrame

    @classmethod
    def fit(cls, silver_df: DataFrame) -> "TemperatureBias":
        """Fit the model on all early forecasts that have a matching settled forecast.

        A city's mean residual is persistent bias plus noise. The bias variance is estimated as the covariance of
        city means across the two halves of the period, and its share of total variance is the shrinkage factor.
        If cities show no persistent bias, the model falls back to the bias per lead time.
        """
        error = F.col(_TARGET_METRIC) - F.col(f"settled_{_TARGET_METRIC}")
        epoch_day = F.unix_date("forecast_date")
        pairs_df = join_settled_forecasts(silver_df, [_TARGET_METRIC]).select(
            "city", "lead_days", epoch_day.alias("day"), error.alias("error")
        )
        pairs_df = checkpoint_reliably(pairs_df)

        lead_stats = (
            pairs_df.groupBy("lead_days")
            .agg(F.avg("error"), F.sum("day"), F.count("*"))
            .collect()
        )
        lead_bias_df = create_small_df(
            silver_df.sparkSession, [row[:2] for row in lead_stats], _LEAD_BIAS_SCHEMA
        )
        mean_day = sum(row[2] for row in lead_stats) / max(
            sum(row[3] for row in lead_stats), 1
        )

        residual = F.col("error") - F.col("lead_bias")
        in_first_half = F.col("day") <= mean_day
        city_stats_df = (
            pairs_df.join(lead_bias_df, "lead_days")
            .groupBy("city")
            .agg(
                F.count("*").alias("pairs"),
                F.avg(residual).alias("mean"),
                F.avg(F.when(in_first_half, residual)).alias("first_mean"),
                F.avg(F.when(~in_first_half, residual)).alias("second_mean"),
            )
        )
        bias_variance, total_variance, avg_pair_count = city_stats_df.agg(
            F.covar_pop("first_mean", "second_mean"), F.var_pop("mean"), F.avg("pairs")
        ).first()

        shrinkage_factor = F.lit(0.0)
        if bias_variance is not None and bias_variance > 0:
            noise_variance = (
                max(total_variance - bias_variance, 0.0)
                * avg_pair_count
                / F.col("pairs")
            )
            shrinkage_factor = bias_variance / (bias_variance + noise_variance)
        return cls(
            lead_bias_df,
            city_stats_df.select(
                "city", (F.col("mean") * shrinkage_factor).alias("city_bias")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TemperatureBias":
        """Load a saved model."""
        return cls(
            spark.read.schema(_LEAD_BIAS_SCHEMA).parquet(f"{path}/by_lead"),
            spark.read.schema(_CITY_BIAS_SCHEMA).parquet(f"{path}/by_city"),
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        run_concurrently(
            self.by_lead.sparkSession,
            lambda: self.by_lead.write.parquet(f"{path}/by_lead"),
            lambda: self.by_city.write.parquet(f"{path}/by_city"),
        )

    def correct(self, silver_df: DataFrame) -> DataFrame:
        """Return each early forecast with its ``corrected_value`` and, if known, ``settled_value`` for comparison."""
        early_df = join_settled_forecasts(silver_df, [_TARGET_METRIC], "left")
        joined_df = early_df.join(self.by_lead, "lead_days", "left").join(
            self.by_city, "city", "left"
        )
        bias = F.coalesce("lead_bias", F.lit(0.0)) + F.coalesce("city_bias", F.lit(0.0))
        return joined_df.select(
            "city",
            "forecast_date",
            "run_date",
            "lead_days",
            F.col(_TARGET_METRIC).alias("raw_value"),
            F.col(f"settled_{_TARGET_METRIC}").alias("settled_value"),
            (F.col(_TARGET_METRIC) - bias).alias("corrected_value"),
        )
