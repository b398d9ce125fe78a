"""Forecast revisions across runs, and accuracy metrics by lead time.

Silver has one row per run, city and date, so the rows per city-day are bounded by the number of runs. The
*settled* forecast is the same-day forecast, which is the baseline for evaluating earlier ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.hazards import is_alert, risk_band
from stormledger.schemas import CITY_DATE_KEY

DRIFT_METRICS = (
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "wind_speed_10m_max",
)


def history(scored_df: DataFrame) -> DataFrame:
    """Return every version of each city-day, with the run that superseded it and its previous score."""
    version_window = Window.partitionBy(*CITY_DATE_KEY).orderBy("run_date")
    return scored_df.select(
        *CITY_DATE_KEY,
        "run_date",
        F.row_number().over(version_window).alias("version"),
        F.lead("run_date").over(version_window).alias("superseded_on"),
        "risk_score",
        F.lag("risk_score").over(version_window).alias("previous_score"),
    )


def band_changes(versions_df: DataFrame) -> DataFrame:
    """Return the versions whose risk band changed, treating a null ``previous_score`` as 'low'."""
    previous_band = F.coalesce(risk_band("previous_score"), F.lit("low"))
    return (
        versions_df.withColumns({"previous_band": previous_band, "band": risk_band()})
        .filter(F.col("band") != F.col("previous_band"))
        .select(
            *CITY_DATE_KEY,
            "run_date",
            "previous_band",
            "band",
            "previous_score",
            "risk_score",
        )
    )


def join_settled_forecasts(
    forecasts_df: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join early forecasts to their settled forecast, adding ``lead_days`` and ``settled_<column>`` columns."""
    lead_days = F.datediff("forecast_date", "run_date")
    settled_df = forecasts_df.filter(lead_days == 0).select(
        *CITY_DATE_KEY, *(F.col(c).alias(f"settled_{c}") for c in columns)
    )
    return (
        forecasts_df.filter(lead_days > 0)
        .withColumn("lead_days", lead_days)
        .join(settled_df, CITY_DATE_KEY, how)
    )


def drift_by_lead(
    silver_df: DataFrame, metrics: Sequence[str] = DRIFT_METRICS
) -> DataFrame:
    """Compute the bias, mean absolute error and RMSE of early forecasts per lead time and metric."""
    metric_stats = []
    for metric in metrics:
        error = F.col(metric) - F.col(f"settled_{metric}")
        metric_stats.append(
            F.struct(
                F.lit(metric).alias("metric"),
                F.count(error).alias("pairs"),
                F.avg(error).alias("bias"),
                F.avg(F.abs(error)).alias("mean_abs_error"),
                F.sqrt(F.avg(error * error)).alias("rms_error"),
            )
        )
    stats_df = (
        join_settled_forecasts(silver_df, metrics)
        .groupBy("lead_days")
        .agg(F.array(*metric_stats).alias("statistics"))
    )
    return stats_df.select("lead_days", F.inline("statistics")).filter(
        F.col("pairs") > 0
    )


def alert_reliability(scored_df: DataFrame) -> DataFrame:
    """Compute the alert confusion matrix, hit rate and false alarm ratio per settled region and lead time."""
    pairs_df = join_settled_forecasts(
        scored_df.withColumn("alert", is_alert()), ["alert", "admin_name"]
    )
    early_alert = F.col("alert")
    settled_alert = F.col("settled_alert")
    hits = F.count_if(early_alert & settled_alert)
    return (
        pairs_df.filter(F.isnotnull("settled_admin_name"))
        .groupBy(F.col("settled_admin_name").alias("region"), "lead_days")
        .agg(
            hits.alias("hits"),
            F.count_if(early_alert & ~settled_alert).alias("false_alarms"),
            F.count_if(~early_alert & settled_alert).alias("misses"),
            F.count_if(~early_alert & ~settled_alert).alias("quiet"),
            F.try_divide(hits, F.count_if(settled_alert)).alias("hit_rate"),
            F.try_divide(
                F.count_if(early_alert & ~settled_alert), F.count_if(early_alert)
            ).alias("false_alarm_ratio"),
        )
    )
